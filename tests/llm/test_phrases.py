"""Collocations against counts of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter

from rivulet.llm.phrases import collocations

SCHEMA = "lang string, text string, phrase int, a string"


def brute_force(rows, min_count, most, percent=100):
    counts, n = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in counts.items():
        holding = [
            f
            for (other, longer), f in counts.items()
            if other == lang and f >= min_count and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        ]
        if len(words) < 2 or a < min_count or any(100 * f >= percent * a for f in holding):
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, best in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:most], 1)
    }


def made_up_rows():
    rng = random.Random(5)
    words = ["Tin", "roof", "é", "zinc oxide", "of", "of", "of", "😀", "ß"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", "?", "\r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(60)) for _ in range(30)]
    rows = [(rng.choice(["xx", None, "und", ""]), t, 1, "a") for t in texts]
    return [*rows, *rows[:5], (None, None, None, None), ("xx", "", 0, ""), ("yy", " \t .,", 0, ""), ("xx", "of " * 5000, 0, "")]


def test_phrases_match_a_count_of_everything(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, most, percent in ((3, 1000, 100), (6, 7, 60)):
        found = collocations(docs, min_count, most, subsumed_percent=percent).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == brute_force(rows, min_count, most, percent)


def test_no_rows_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), 1).collect() == []
