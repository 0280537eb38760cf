"""Phrase collocations by stripes: for each run of words, a counter of the words that follow it.

A task keeps one counter (a stripe) per prefix; stripes of all tasks are merged
element by element.  The merged stripes hold everything a phrase is judged by:
its own count, those of its parts, and those of the phrases that extend it.  A
phrase can only be frequent if its parts are.  So pairs and then triples are
counted by their hashes first, and stripes filled only from those that may be frequent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import ranked, staged
from rivulet.llm.sieve import KnownWords, sieve, which_pass

#: Longest phrase, in words.
MAX_WORDS = 5
#: Counters are handed on once a task has so many of them.
_MOST_HELD = 400_000
_STRIPES = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("stripe", pa.map_(pa.string(), pa.int64()))])
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_END = bytes.maketrans(_ENDS, b"." * len(_ENDS))

Stripes = dict[tuple[str, bytes], Counter]


def split_words(text: bytes | None) -> list[bytes]:
    """Words between spaces and tabs, A-Z lower-cased, with ``.`` wherever a piece of text ends."""
    return (text or b"").lower().translate(_TO_END).replace(b".", b" . ").split()


def _joined(parts: np.ndarray) -> np.ndarray:
    """A hash for each part and the next, such as two words or two overlapping pairs; 0 where either is 0."""
    a, b = parts[:-1], parts[1:]
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xD6E8FEB86659FD93)
    return np.where((a != 0) & (b != 0), mixed ^ mixed >> np.uint64(32) | np.uint64(1 << 63), np.uint64(0))


class _Hashes:
    """Texts as hashes of words, of pairs and so on, each 0 where it must be rare."""

    def __init__(self, words: Broadcast, *longer: Broadcast):
        self.words, self.longer, self.known = words, longer, {}

    def of(self, lang: str, words: list[bytes]) -> list[np.ndarray]:
        """The hashes by length, each at the place of its first word; the ends of pieces are 0."""
        if lang not in self.known:
            self.known[lang] = KnownWords(lang, self.words)
            self.known[lang][b"."] = 0
        found = [np.fromiter(map(self.known[lang].__getitem__, words), np.uint64, len(words))]
        for frequent in self.longer:
            parts = _joined(found[-1])
            found.append(np.where(which_pass(frequent.value, parts), parts, np.uint64(0)))
        return found


def _single_words(lang: str, words: list[bytes], stripes: Stripes) -> None:
    stripes[lang, b""].update(words)
    del stripes[lang, b""][b"."]


def _phrases(frequent: list[Broadcast], max_words: int):
    """Counts the pairs, and the longer phrases of frequent triples, that may be frequent."""
    hashes = _Hashes(*frequent)

    def count(lang: str, words: list[bytes], stripes: Stripes) -> None:
        _, pairs, triples = hashes.of(lang, words)
        triples = (triples != 0).tobytes()
        for i in np.flatnonzero(pairs).tolist():
            prefix, at = words[i], i + 1
            stripes[lang, prefix][words[at]] += 1
            while at < i + max_words - 1 and triples[at - 1 : at] == b"\x01":
                prefix, at = prefix + b" " + words[at], at + 1
                stripes[lang, prefix][words[at]] += 1

    return count


def _hash_counts(texts: DataFrame, *frequent: Broadcast) -> DataFrame:
    """``hash, f``: how often each phrase occurs that is one word longer than ``frequent`` has lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = _Hashes(*frequent), [], 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "f"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found = _joined(hashes.of(lang, split_words(text))[-1])
                held.append(found[found != 0])
                size += len(held[-1])
                if size > 5 * _MOST_HELD:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    return texts.mapInArrow(run, "hash bigint, f bigint").groupBy("hash").agg(F.sum("f").alias("f"))


def _handed_on(stripes: Stripes) -> pa.RecordBatch:
    offsets = [0]
    for stripe in stripes.values():
        offsets.append(offsets[-1] + len(stripe))
    words = pa.array([w for stripe in stripes.values() for w in stripe], pa.string())
    counts = pa.array([n for stripe in stripes.values() for n in stripe.values()], pa.int64())
    langs, prefixes = zip(*stripes)
    merged = pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), words, counts)
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(prefixes, pa.string()), merged], schema=_STRIPES)


def _merged(docs: DataFrame, count: Callable[[str, list[bytes], Stripes], None]) -> DataFrame:
    """``lang, prefix, next, f``: the stripes that ``count`` fills in each task, merged element by element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: Stripes = defaultdict(Counter)
        seen = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = split_words(text)
                count(lang, words, stripes)
                seen += len(words)
                if seen > _MOST_HELD:
                    seen = 0
                    if sum(map(len, stripes.values())) > _MOST_HELD:
                        yield _handed_on(stripes)
                        stripes.clear()
        if stripes:
            yield _handed_on(stripes)

    stripes = docs.mapInArrow(run, "lang string, prefix string, stripe map<string,bigint>")
    cells = stripes.select("lang", "prefix", F.explode("stripe").alias("next", "f"))
    return cells.groupBy("lang", "prefix", "next").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``max_words`` words that occur ``min_count`` times or more, and each language's number of words.

    The first table has ``lang, words`` (an array) and ``f``; the second ``lang`` and ``n``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    single = staged(_merged(texts, _single_words), "words")
    often = F.col("f") >= min_count
    frequent = [sieve(single.where(often), F.xxhash64(F.concat_ws(" ", "lang", "next")))]
    for _ in ("pairs", "triples"):
        frequent.append(sieve(_hash_counts(texts, *frequent).where(often), F.col("hash")))
    longer = _merged(texts, _phrases(frequent, max_words))
    every = single.unionByName(longer).where(often)
    prefix = F.when(F.col("prefix") == "", F.array().cast("array<string>")).otherwise(F.split("prefix", " "))
    phrases = every.select("lang", F.array_append(prefix, F.col("next")).alias("words"), "f")
    return staged(phrases, "phrases"), single.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(
    docs: DataFrame, min_count: int = 100, most: int = 2000, max_words: int = MAX_WORDS, subsumed_percent: int = 100
) -> DataFrame:
    """The phrases whose words stand together more often than their parts would by chance, best first.

    ``docs`` has ``lang`` and ``text``; other columns are ignored, a null language is ``und``, a null text empty.
    Texts are cut into pieces at ``.,;:!?`` and line breaks, and these into words at spaces and tabs.

    Returns each language's first ``most`` phrases of 2 to ``max_words`` words that occur ``min_count`` times or
    more: ``lang, rank, phrase, a, l, r, n, score``.  Cut in two, a phrase that occurs ``a`` times scores
    1000 ``a n / (l r)``, rounded down, for parts that occur ``l`` and ``r`` times among ``n`` words; the cut with
    the lowest score counts, the first of several.  A phrase is left out if a longer one that holds it reaches
    ``subsumed_percent`` of its count.  Ties go to the more frequent phrase, then to the first by its UTF-8 bytes.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words)
    length = F.size("words")
    # A longer phrase that holds this one also holds it extended by one word, which is as frequent at least.
    shorter = F.array(F.slice("words", 1, length - 1), F.slice("words", 2, length - 1))
    extended = phrases.where(length > 2).select("lang", F.explode(shorter).alias("words"), F.col("f").alias("extended"))
    extended = extended.groupBy("lang", "words").agg(F.max("extended").alias("extended"))
    kept = phrases.where(length > 1).join(extended, ["lang", "words"], "left")
    kept = kept.where(F.col("extended").isNull() | (100 * F.col("extended") < subsumed_percent * F.col("f")))
    cuts = kept.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, length)})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", 1000 * exact["a"] * exact["n"], exact["l"] * exact["r"])
    scored = cuts.join(totals, "lang").groupBy("lang", "words", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    found = scored.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = ranked(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
