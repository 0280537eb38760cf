import random

import pytest
import xxhash

from rivulet.llm import simhash
from rivulet.llm.components import connected_components
from tests.llm.conftest import clashing


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most):
    """``{id: smallest reachable id}`` by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_match_a_plain_count(odd_texts):
    for text in odd_texts[:-1]:
        got = simhash.fingerprint(None if text is None else text.encode())
        assert got % (1 << 64) == plain_fingerprint(text)


def test_hashes_are_those_of_spark(spark):
    assert spark.sql("SELECT xxhash64('a b c')").first()[0] % (1 << 64) == xxhash.xxh64_intdigest(b"a b c", 42)


def test_every_document_gets_its_component(odd_documents, odd_texts):
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(odd_texts[:-1])]
    want = plain_components(prints, 3)
    got = simhash.near_duplicates(clashing(odd_documents)).collect()
    assert len(got) == odd_documents.count()
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] in want} == want


@pytest.mark.parametrize("most", [0, 1, 3, 5])
def test_links_join_all_close_fingerprints(spark, most):
    rng = random.Random(most)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for seed in list(prints)[:3]:  # crowds and chains of close fingerprints
        at = seed
        for _ in range(60):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, most + 1)))
            prints |= {at, seed ^ (1 << rng.randrange(64))}
    rows = list(enumerate(sorted(prints)))
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in rows], "node long, fingerprint long")
    links = simhash.near_links(table, most)
    values = dict(rows)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in values} == plain_components(rows, most)


def test_crowds_do_not_give_all_pairs(spark):
    centre = 0x0123456789ABCDEF
    prints = {centre ^ (1 << a) ^ (1 << b) for a in range(48) for b in range(a)}
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    near = simhash.near_links(table, 3)
    pairs = sum((a ^ b).bit_count() <= 3 for a in prints for b in prints) // 2
    assert near.count() < pairs / 2


def test_one_of_each_group_stays(odd_documents, no_documents):
    docs = clashing(odd_documents)
    classes = simhash.near_duplicates(docs)
    kept = simhash.one_of_each(docs, classes)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in classes.collect()})
    assert simhash.one_of_each(no_documents, simhash.near_duplicates(no_documents)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {1001: 1000}
