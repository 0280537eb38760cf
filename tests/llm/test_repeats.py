"""Removal of repeated passages against a count of every passage, on texts made up for the test."""

import random
from collections import Counter

from rivulet.llm.repeats import without_repeats

SCHEMA = "doc_id bigint, text string, start int, stop int, t1 string"
LENGTH = 90


def brute_force(rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    seen = Counter(t[i : i + LENGTH] for _, t in texts for i in range(len(t) - LENGTH + 1))
    found = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
        edges = [i for i in range(len(text) + 1) if (gone[i - 1 : i] or b"\0") != (gone[i : i + 1] or b"\0")]
        found.append((doc_id, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found, key=str)


def removed(spark, rows):
    found = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), LENGTH).collect()
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found), key=str)


def test_repeats_match_a_count_of_every_passage(spark):
    rng = random.Random(11)

    def prose(n, letters="abcdefgh élß😀"):
        return "".join(rng.choices(letters, k=n))

    shared = [prose(n) for n in (LENGTH - 30, LENGTH, LENGTH + 5, 300, 1500)]
    texts = [prose(rng.randint(0, 200)) + rng.choice(shared) + prose(rng.randint(0, 200)) for _ in range(40)]
    base = prose(2000)
    texts += [base[:k] + "#" + base[k + 1 :] for k in range(100, 2000, 130)]  # copies with one letter changed
    texts += [base[300:700], base, base, "", "short", "short", None, None]
    texts += ["a" * 700, "ab" * 300, "abc" * 40 + prose(50), prose(30_000, "ab"), prose(400, "a ")]
    rows = [(i if i % 7 else None, t, 1, None, "x") for i, t in enumerate(texts)]
    rows += rows[:2] + [(1, prose(150), 0, 0, "")]
    assert removed(spark, rows) == brute_force(rows)


def test_unique_and_missing_texts_stay(spark):
    assert removed(spark, []) == []
    assert removed(spark, [(1, "x" * (LENGTH - 1), 0, 0, "")]) == [(1, LENGTH - 1, [], b"x" * (LENGTH - 1))]
