import hashlib
import random
import re

import pytest

from rivulet.llm import decontamination as d
from rivulet.llm.queries import benchmark_overlap_query
from tests.llm.conftest import clashing

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    """``{doc: (words, covered words, items)}`` by looking every window up everywhere."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (items_here := windows.get(tuple(words[i : i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= items_here
        out[doc] = (len(words), len(hit), found)
    return out


def test_given_tables_match_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = plain(docs, items)
    rows = benchmark_overlap_query(spark, folder).collect()
    assert len(rows) == len(docs)
    assert any(r["contaminated"] for r in rows)
    for r in rows:
        n, hit, found = want[r["doc_id"]]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r)[1:] == (n, hit, len(found), digest, hit > 0)


@pytest.mark.parametrize("seed", [5, 6])
def test_random_overlaps_and_short_items(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "c", "d"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 6, 9, 10, 12, 150])))) for i in range(12)] + [(3, "a b!"), (20, None)]
    docs = [(i, " ".join(rng.choices([*vocabulary, "new"], weights=[9, 9, 9, 9, 1], k=rng.choice([0, 3, 9, 10, 11, 400])))) for i in range(40)]
    docs += [(i + 40, f"new {t} New. {t[:30]}") for i, (_, t) in enumerate(items) if t]
    table = spark.createDataFrame(docs + docs[:2] + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain([*docs, (99, None)], items)
    rows = d.find_overlaps(clashing(table), benchmark).collect()
    assert len(rows) == len(docs) + 3
    for r in rows:
        covered = sum(s["stop"] - s["start"] for s in r["spans"])
        assert (r["n_words"], covered, set(r["item_ids"])) == (*want[r["doc_id"]][:2], set(map(str, want[r["doc_id"]][2])))
    clean = d.without_overlaps(clashing(table), benchmark)
    assert clean.columns == clashing(table).columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_odd_documents_and_empty_tables(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(None, "lazy dog while seven wizards box quietly near the old stone")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in d.find_overlaps(odd_documents, benchmark).collect()}
    assert {i for i, r in rows.items() if r["spans"]} == {6, 7, 8, 9}
    assert rows[6]["item_ids"] == [None]
    assert d.find_overlaps(odd_documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert d.find_overlaps(no_documents, benchmark).count() == 0


def test_a_passage_of_every_item_and_document(spark):
    """Made-up texts that all hold one passage, and one that holds its words in another order."""
    passage = "read the text below and choose the best answer to each question that follows"
    benchmark = spark.createDataFrame([(i, f"{passage} item{i}") for i in range(300)], "item_id long, text string")
    docs = [(i, f"start{i} {passage} stop{i}") for i in range(200)] + [(200, " ".join(reversed(passage.split())))]
    rows = d.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    found = {r["doc_id"]: ([tuple(s) for s in r["spans"]], len(r["item_ids"])) for r in rows}
    assert found == {i: ([(1, 15)], 300) for i in range(200)} | {200: ([], 0)}
