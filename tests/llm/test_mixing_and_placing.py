import base64
from collections import Counter, defaultdict

import pytest

from rivulet.llm import mixing, sharding, tokens
from rivulet.llm.queries import VOCABULARY, source_mix_query, token_totals_query
from tests.llm.conftest import clashing


def targets(sizes, weights, share, most):
    """Targets by sharing the excess out again until none is above its cap."""
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = {s for s in sizes if s not in capped}
        level = (total - sum(capped.values())) / sum(weights[s] for s in free) if free else 0
        over = {s for s in free if level * weights[s] > most * sizes[s]}
        if not over:
            return capped | {s: level * weights[s] for s in free}
        capped |= {s: most * sizes[s] for s in over}


def check_mix(rows, sizes, source_of, taken="taken"):
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    got = defaultdict(int)
    for r in rows:
        assert r["source_size"] == sizes[source_of[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source_of[r["doc_id"]]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        got[source_of[r["doc_id"]]] += r["taken"]
    for s in sizes:
        assert abs(got[s] - want[s]) <= 1


def test_given_documents_meet_their_targets(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    sizes = Counter()
    for d in docs:
        sizes[d["source"]] += len((d["text"] or "").encode().split())
    rows = source_mix_query(spark, folder).collect()
    assert len(rows) == len(docs)
    check_mix(rows, sizes, {d["doc_id"]: d["source"] for d in docs})
    assert rows == source_mix_query(spark, folder).collect()
    positions = [r["position"] for r in rows if r["position"] is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1


def test_odd_documents_mix(spark, odd_documents, no_documents):
    docs = clashing(odd_documents)
    mix = mixing.mix_sources(docs, mixing.alternating_schedule(docs, (3, 1, 2)), 1.5, 2)
    sizes, source_of = Counter(), {}
    for d in odd_documents.collect():
        sizes[d["source"]] += len((d["text"] or "").encode().split())
        source_of[d["doc_id"]] = d["source"]
    check_mix(mix.collect(), sizes, source_of)
    ordered = mixing.in_training_order(docs, mix)
    assert ordered.columns == docs.columns and ordered.count() > 0
    empty = mixing.mix_sources(no_documents, mixing.alternating_schedule(no_documents, (3, 1, 2)))
    assert mixing.in_training_order(no_documents, empty).count() == 0


def test_sources_without_words_are_taken_0_times(spark):
    rows = [(1, "a b c", "full"), (2, None, "silent"), (3, "", "silent"), (4, " \n", None)]
    for some in (rows, rows[1:]):
        docs = spark.createDataFrame(some, "doc_id long, text string, source string")
        mix = mixing.mix_sources(docs, mixing.alternating_schedule(docs, (3, 1, 2)), 1.5, 2)
        assert {r["doc_id"]: (r["size"], r["taken"]) for r in mix.collect()} == {i: (3, 5) if i == 1 else (0, 0) for i, *_ in some}


def test_a_rising_source_comes_late(spark):
    docs = spark.createDataFrame([(i, "a b c", "up" if i % 2 else "down") for i in range(400)], "doc_id long, text string, source string")
    schedule = spark.createDataFrame([("up", 0.0, 2.0), ("down", 2.0, 0.0)], "source string, start_weight double, end_weight double")
    mix = mixing.mix_sources(docs, schedule)
    order = [r["source"] for r in mixing.in_training_order(docs, mix).collect()]
    assert len(order) == 400
    # Half way through, the rising source has given a quarter of its words, the falling one three quarters.
    assert order[:200].count("up") == pytest.approx(50, abs=3)


def test_lookup_table_is_even_and_stable():
    names = [f"n{i}" for i in range(10)]
    full, less = (sharding.lookup_table(x, 1009) for x in (names, names[:-1]))
    counts = Counter(full)
    assert len(counts) == 10 and max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 9)
    assert moved < 0.2 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad)
    with pytest.raises(ValueError):
        sharding.lookup_table(["a"], 1000)


def test_each_row_gets_the_shard_of_its_slot(spark, odd_documents, no_documents):
    names = ["a", "b", "c"]
    docs = clashing(odd_documents).selectExpr("*", "'old' AS shard")
    placed = sharding.place_in_shards(docs, names, 101)
    assert placed.columns == docs.columns and placed.count() == docs.count()
    slots = placed.selectExpr("shard", "pmod(xxhash64(doc_id), 101) AS s").collect()
    assert all(r["shard"] == names[sharding.lookup_table(names, 101)[r["s"]]] for r in slots)
    assert sharding.place_in_shards(no_documents, names).count() == 0


@pytest.fixture(scope="module")
def encoding():
    import os

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    return data, tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_long_pieces_are_counted_but_not_remembered(encoding):
    data, plain = encoding
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    counts = tokens._Counts(ranks)
    text = "".join(chr(0x4E00 + i % 997) for i in range(3000)) + " and a short end"
    assert counts.of(text) == len(plain.encode_ordinary(text))
    assert sorted(counts) == [" a", " and", " end", " short"]


def test_counts_are_those_of_the_tokenizer(spark, encoding, odd_documents, odd_texts):
    data, plain = encoding
    texts = [*odd_texts, "a  b\n c \n\nd it's  ", " lead\u00a0 x\u2003 y", "1 2  34 !? <|endoftext|> é"]
    docs = spark.createDataFrame([(i, t, "s", "l") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    got = {r["doc_id"]: r["tokens"] for r in tokens.count_documents(clashing(docs), data, "v1").collect()}
    assert got == {i: len(plain.encode_ordinary(t or "")) for i, t in enumerate(texts)}


def test_given_documents_total(spark, data_root, encoding):
    folder = f"{data_root}/sf0.001"
    want = defaultdict(lambda: [0, 0])
    for d in spark.read.parquet(f"{folder}/documents.parquet").collect():
        want[d["source"], d["lang"]][0] += 1
        want[d["source"], d["lang"]][1] += len(encoding[1].encode_ordinary(d["text"] or ""))
    got = {(r["source"], r["lang"]): [r["documents"], r["tokens"]] for r in token_totals_query(spark, folder).collect()}
    assert got == {k: v for k, v in want.items()}


def test_batches_of_changes(spark, scratch):
    schema = "doc_id long, source string, lang string, tokenizer_version string, tokens long"

    def counts(*rows):
        return spark.createDataFrame([(*r, "v1", n) for *r, n in rows], schema)

    def totals():
        return {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in tokens.token_totals(spark, scratch).collect()}

    tokens.commit_batch(tokens.signed_changes(counts((1, "a", "en", 5), (2, "a", "en", 7), (3, None, None, 2))), scratch, 0)
    assert totals() == {("a", "en"): (2, 12), (None, None): (1, 2)}
    # The first is counted anew, the second moves, the third goes; a retry changes nothing.
    later = tokens.signed_changes(
        inserts=counts((1, "a", "en", 6), (2, "b", "en", 7)), deletes=counts((1, "a", "en", 5), (2, "a", "en", 7), (3, None, None, 2))
    )
    for _ in range(2):
        tokens.commit_batch(later, scratch, 1)
        assert totals() == {("a", "en"): (1, 6), ("b", "en"): (1, 7)}
    tokens.commit_batch(tokens.signed_changes(counts().limit(0)), scratch, 2)
    assert totals() == {("a", "en"): (1, 6), ("b", "en"): (1, 7)}
    with pytest.raises(ValueError):
        tokens.signed_changes()
