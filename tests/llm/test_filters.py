import math
import random

import pytest
from pyspark.sql import functions as F

from rivulet.llm import licenses, quality, toxicity, urls
from rivulet.llm.queries import LICENCE_PHRASES, URL_RULES, licence_scan_query, quality_query, toxicity_query
from tests.llm.conftest import clashing
from tests.llm.test_decontamination import words_of


@pytest.mark.parametrize(
    "url, want",
    [
        (None, ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        ("no scheme/en/", ("", "", None, "allow")),
        ("http://A.Example.COM/EN/x?y#z", ("a.example.com", "/EN/x", "com/", "allow")),
        ("http://a.example.com/en/x", ("a.example.com", "/en/x", "example.com/en/", "block")),
        ("x://www.example.com/en/#a/b", ("www.example.com", "/en/", "www.example.com/en/", "allow")),
        ("http://example.com", ("example.com", "", None, "allow")),
        ("http://notnet/es/", ("notnet", "/es/", None, "allow")),
        ("http://a.net/fr/1://b", ("a.net", "/fr/1://b", "net/fr/", "block")),
        ("http://cheap-pills.org/", ("cheap-pills.org", "/", None, "block")),
        ("http://cheap.org/cheap", ("cheap.org", "/cheap", None, "allow")),
        ("http://essex.org/porn", ("essex.org", "/porn", None, "block")),
        ("http://a.org?casinos=1#bet", ("a.org", "", None, "block")),
        ("http://a.org?casinosx=1#bet", ("a.org", "", None, "allow")),
        ("http://xxx\n.org/a\nb", ("xxx\n.org", "/a\nb", None, "block")),
    ],
)
def test_urls(spark, url, want):
    pages = spark.createDataFrame([(1, url, "a")], "page_id long, url string, host string")
    assert tuple(urls.judge_urls(pages, URL_RULES).first())[1:5] == want
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_url_vocabulary(spark):
    """Made-up URLs: unwanted ones in several word forms, and clean ones that hold one term or parts of terms."""
    unwanted = [
        "free-bets.org", "casino-win.org", "casinos.org/winners", "a.org/betting/bonuses", "slots.org/roulette", "x-rated.org",
        "adult_videos.org", "a.org/sexcams/1", "nudes.org/webcams", "a.org/replica.watches", "payday-loans.org", "cheapest.org/pill",
        "torrents.org/cracked", "ads-tracker.org", "a.org/viagra+no+prescription", "ads-serve.org", "buy-viagra.org", "xxx.org/a",
        "a.org/warez/keygens", "a.org/cialis/cheap",
    ]
    clean = [
        "library.org/young-adult/books", "a.org/bet/bets/betting", "a.org/free/win/setup.exe", "essex.org/cocktails",
        "farms.org/winter", "scunthorpe.org/analysis", "a.org/adult-education?ref=x", "bank.org/loan/loans", "a.org/document/title",
        "bird.org/great-tits", "a.org/summa-cum-laude", "track.org/parcel", "a.org/alphabets",
        "encyclopedia.org/wiki/Phishing", "health.org/viagra", "a.org/item?id=xxx", "a.org/blog/how-to-report-spam",
    ]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(unwanted + clean)], "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages).collect()}
    assert [u for i, u in enumerate(unwanted + clean) if verdicts[i] != ("block" if i < len(unwanted) else "allow")] == []


def places(text, phrases):
    words = words_of(text)
    each = [(i, p) for p in phrases for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(i for i, _ in each), sorted({phrases[p] for _, p in each})


def test_licence_notices_match_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = licence_scan_query(spark, folder).collect()
    assert len(rows) == len(texts) and any(r["n_base"] for r in rows)
    for r in rows:
        n, at, labels = places(texts[r["doc_id"]], LICENCE_PHRASES)
        assert tuple(r)[1:6] == (n, len(at), at[0] if at else None, at[-1] if at else None, ",".join(labels))
        assert set(labels) <= set(r["labels"].split(",")) if labels else True
        assert 0 <= r["score"] <= 1


def test_licence_places_in_odd_texts(spark, odd_documents):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["CC", "by", "all-rights", "ALL", "rights", "reserved!", "é", "cc"], k=60)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan_licences(clashing(docs), LICENCE_PHRASES).collect():
        assert (r["n_words"], sorted(r["places"]), r["base_labels"]) == places(texts[r["doc_id"]], LICENCE_PHRASES)
    assert licenses.scan_licences(odd_documents, LICENCE_PHRASES).where("size(labels) > 0").count() == 0


@pytest.mark.parametrize(
    "text, want",
    [
        ("MIT", (["mit"], 0.1)),
        ("MIT OR GPL-2.0-only", (["mit", "gpl-2.0-only"], 0.1)),
        ("mit and gpl-2.0-only", (["mit", "gpl-2.0-only"], 0.6)),
        ("CC0-1.0 OR GPL-2.0-only AND Proprietary", (["cc0-1.0", "gpl-2.0-only", "proprietary"], 0.0)),
        ("(CC0-1.0 OR GPL-2.0-only) AND Apache-2.0 */", (["cc0-1.0", "gpl-2.0-only", "apache-2.0"], 0.1)),
        ("GPL-3.0 WITH Classpath-exception-2.0 OR Proprietary", (["gpl-3.0", "proprietary"], pytest.approx(0.45))),
        ("MIT and then more prose", (["mit"], 0.1)), ("MIT with kind regards", (["mit"], 0.1)), ("see the file", None),
        ("BSD-3-Clause.", (["bsd-3-clause"], 0.1)), ("GPLv3 or mitigation", (["gplv3"], 0.6)),
        ("", None), ("OR MIT", None), ("(MIT", None), ("MIT AND", None), ("()", None),
    ],
)
def test_licence_expressions(text, want):
    assert licenses.evaluate_expression(text) == want


@pytest.mark.parametrize(
    "text, labels, restriction",
    [
        ("GNU Lesser General Public License", ["gpl", "lgpl"], 0.4),
        ("GNU Affero General Public License, or the General Public License", ["agpl", "gpl"], 0.8),
        ("under the BSD 3-Clause License", ["bsd"], 0.1), ("ISC License", ["isc"], 0.1),
        ("Eclipse Public License 2.0", ["epl"], 0.4), ("The MIT licence", ["mit"], 0.1),
        ("a driving licence, issued by the public library", [], 0.0),
    ],
)
def test_notices(spark, text, labels, restriction):
    """Made-up notices and an ordinary sentence."""
    row = licenses.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"), LICENCE_PHRASES).first()
    assert (row["labels"], row["restriction"]) == (labels, restriction)


def test_tagged_expressions_add_their_licences(spark):
    docs = spark.createDataFrame([(1, "# SPDX-License-Identifier: (MIT OR LGPL-2.1)\ncode")], "doc_id long, text string")
    row = licenses.scan_licences(docs, LICENCE_PHRASES).first()
    assert (row["labels"], row["restriction"]) == (["lgpl-2.1", "mit"], 0.1)


def weight(text, insults={"idiot": 2.0}):
    """Weight of one made-up clause."""
    lexicon = toxicity._lexicon(insults)
    return toxicity.clause_weight([lexicon.get(w.encode(), ("other", 0.0)) for w in text.lower().split()])


def test_grammar_weighs_clauses_not_words():
    assert weight("you idiot") > weight("some idiot") > weight("he said idiot") > 0
    assert weight("not an idiot") < weight("an idiot") / 2
    assert weight("i will kill you") > weight("i will not kill you") > weight("kill the process") == 0
    assert weight("you are here") == 0


def test_threats_and_ordinary_sentences(spark, data_root):
    """Made-up sentences: threats said outright, and everyday ones that hold the same words."""
    toxic = ["I will kill you", "We'll hurt him badly", "I am going to stab you!", "You are a pathetic loser", "Shut up, you pig"]
    clean = [
        "Take out the trash before noon", "Hang it on the wall, then tell her", "I will hang your coat", "We beat them in the final",
        "Smoking will kill you", "I won't hurt you", "I don't want to hurt you", "Kill the process, then call him", "I shoot them an email",
        "The clown made her laugh", "", "He said: they burn wood",
    ]
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels)
    rows = spark.createDataFrame([(t,) for t in toxic + clean], "text string")
    found = {r["text"]: r["score"] for r in rows.select("text", model.score("text").alias("score")).collect()}
    assert {t for t, score in found.items() if score >= 0.7} == set(toxic), found


def test_the_grammar_equals_a_plain_reading_of_its_parts():
    """The composed machine against its parts, run one by one over random clauses."""
    parts = [toxicity.TARGETED, toxicity.THREATENING, toxicity.SPOKEN, toxicity.NAMED, toxicity.NEGATED, toxicity.REPORTED]
    rng = random.Random(1)
    for _ in range(500):
        clause = [(rng.choice([*toxicity.CLASSES, "other"]), rng.choice([0.0, 1.0, 2.5])) for _ in range(rng.randrange(12))]
        factors = [[1.0] * len(clause) for _ in parts]
        for part, out in zip(parts, factors):
            state = part.start
            for i, (kind, _) in enumerate(clause):
                state, out[i] = part.step(state, kind)
        want = sum(weight * math.prod(f) for (_, weight), f in zip(clause, zip(*factors)))
        assert toxicity.clause_weight(clause) == pytest.approx(want)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity_query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    found = {(r["toxic"], r["predicted"]): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    print(found)
    assert found[1, 1] / (found[1, 1] + found.get((1, 0), 0)) > 0.6
    assert found.get((0, 1), 0) / found[0, 0] < 0.01


def test_insults_are_learned_from_neighbours_that_end_alike(spark):
    """Made-up texts with a made-up insult, each time after another word with the same ending."""
    rows = [(f"{w}ing gronk", 1) for w in "bak box cod cook danc draw fish mow paint sail sing walk".split()]
    sample = spark.createDataFrame(rows + [("a quiet day", 0)] * len(rows), "text string, label int")
    assert set(toxicity.learn_insults(sample)) == {"gronk", *toxicity.INSULTS.split()}


def test_toxicity_without_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(odd_documents, labels)
    scores = clashing(odd_documents).select(model.score("text").alias("s"))
    assert scores.where("s BETWEEN 0 AND 0.5").count() == odd_documents.count()
    insult = spark.createDataFrame([("You are an idiot, you stupid clown!",)], "text string")
    assert insult.select(model.score("text")).first()[0] > 0.7
    assert no_documents.select(model.score("text")).count() == 0


def test_quality_on_given_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = quality_query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = {(r["quality"], r["keep"]): r["count"] for r in rows.groupBy("quality", "keep").count().collect()}
    print(found)
    assert found.get((1, False), 0) / found[1, True] < 0.02
    assert found[0, False] / (found[0, False] + found.get((0, True), 0)) > 0.8


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    rows = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", (model.probability("text") >= 0.5).cast("int").alias("good"))
    assert rows.where("quality = good").count() / rows.count() > 0.95


def test_small_sites_lean_on_the_corpus(spark):
    rows = [(i, "good words " * 20, "large", "a", 1) for i in range(200)] + [(i, "!!! " * 30, "junk", "a", 1) for i in range(300, 500)]
    rows += [(900, "good words " * 20, "small", "a", 1), (901, "good words " * 20, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = docs.select("doc_id", (F.col("source") != "junk").cast("int").alias("quality"))
    judged = quality.judge_quality(clashing(docs), quality.fit_quality(docs, labels)).select("document.source", "site_score", "keep")
    score = {r["source"]: r["site_score"] for r in judged.distinct().collect()}
    assert score["large"] > score["small"] > score["junk"] and None in score
    assert judged.where("keep").count() == 202


def test_quality_of_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    docs = clashing(odd_documents)
    kept = quality.good_documents(docs, quality.fit_quality(docs, labels))
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert quality.good_documents(no_documents, quality.fit_quality(no_documents, labels)).count() == 0
