"""Benchmark decontamination by winnowing.

Documents and benchmark items are turned into hashes of short word sequences
(grams), and of every few consecutive hashes only the smallest is kept.  Two
texts that share :data:`WINDOW_WORDS` words in a row always keep a common hash
there, so only kept hashes of documents are looked for among those of the benchmark.
Each hit is then extended to the full windows around it, and a join on the
windows' fingerprints tells which of them stand in which items.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from rivulet.llm.common import plain_words, staged, text_column
from rivulet.llm.sieve import sieve, which_pass

#: Words in a row that count as shared: GRAM_WORDS + GRAMS - 1.
WINDOW_WORDS = 10
GRAM_WORDS = 5
GRAMS = WINDOW_WORDS - GRAM_WORDS + 1
#: Document words handled at a time.
_BATCH_WORDS = 500_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Factors of the two hashes that make up a window's fingerprint; grams use the first.
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

_WINDOWS = "windows:array<struct<a:bigint,b:bigint,words:int,starts:array<int>>>"


class _Codes(dict):
    """A 64-bit code for each word, worked out when first asked for; long words are not remembered."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        if len(word) <= 40:
            if len(self) >= 400_000:
                self.clear()
            self[word] = code
        return code

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _hashed(columns: Iterable[np.ndarray], factor: np.uint64 = _FACTORS[0]) -> np.ndarray:
    """A hash of the codes that stand at the same place in all columns."""
    total = np.uint64(0)
    for column in columns:
        total = total * factor + column
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive codes."""
    return _hashed(codes[i : max(i, len(codes) - n + 1 + i)] for i in range(n))


def _kept(grams: np.ndarray) -> np.ndarray:
    """Places of the grams that are smallest in some run of :data:`GRAMS`."""
    runs = len(grams) - GRAMS + 1
    if runs <= 0:
        return np.zeros(0, np.int64)
    least = grams[:runs].copy()
    for i in range(1, GRAMS):
        np.minimum(least, grams[i : i + runs], out=least)
    kept = np.zeros(len(grams), bool)
    for i in range(GRAMS):
        kept[i : i + runs] |= grams[i : i + runs] == least
    return np.flatnonzero(kept & (grams != _NONE))


def _fingerprints(codes: np.ndarray, starts: np.ndarray, n: int) -> list[np.ndarray]:
    """Both hashes of the ``n`` words from each start on, as signed integers."""
    return [_hashed((codes[starts + i] for i in range(n)), factor).view(np.int64) for factor in _FACTORS]


def _item_column(text: str) -> Column:
    """``words, keys, windows`` of each benchmark text: its windows' length and different fingerprints.

    ``keys`` are the hashes by which documents find them: the kept grams, or the window itself where it is too short.
    """

    def scan(texts: list[bytes | None]) -> list[tuple]:
        codes, out = _Codes(), []
        for text in texts:
            words = codes.of(plain_words(text))
            n = min(len(words), WINDOW_WORDS)
            if not n:
                out.append((0, [], []))
                continue
            a, b = _fingerprints(words, np.arange(len(words) - n + 1), n)
            grams = _rolling(words, GRAM_WORDS) if n == WINDOW_WORDS else None
            keys = a if grams is None else np.unique(grams[_kept(grams)]).view(np.int64)
            out.append((n, keys.tolist(), list(set(zip(a.tolist(), b.tolist())))))
        return out

    return text_column(scan, "struct<words:int,keys:array<bigint>,windows:array<struct<a:bigint,b:bigint>>>", text)


def _candidates(texts: list[list[bytes]], lengths: Sequence[int], bits: bytes, codes: _Codes) -> list[list[tuple]]:
    """For each text, given as its words: its windows that may stand in the benchmark, and where they start."""
    ends = np.cumsum([len(t) for t in texts]) + np.arange(len(texts))  # a gap follows each text
    words = codes.of([w for text in texts for w in (*text, b"")])
    found = []
    for n in lengths:
        hashes = _rolling(words, GRAM_WORDS if n == WINDOW_WORDS else n)
        if n == WINDOW_WORDS:
            for i in range(GRAM_WORDS):
                at = ends - i
                hashes[at[(at >= 0) & (at < len(hashes))]] = _NONE
            kept = _kept(hashes)
            hits = kept[which_pass(bits, hashes[kept])]
            starts = np.unique(hits[:, None] - np.arange(GRAMS))
            starts = starts[starts >= 0]
        else:  # too short for a kept gram: looked up everywhere
            starts = np.flatnonzero(which_pass(bits, hashes))
        text_of = np.searchsorted(ends, starts)
        inside = starts + n <= ends[np.minimum(text_of, len(ends) - 1)]
        starts, text_of = starts[inside], text_of[inside]
        begins = np.concatenate([[0], ends[:-1] + 1])[text_of]
        found.append((text_of, *_fingerprints(words, starts, n), np.full(len(starts), n), starts - begins))
    out: list[list[tuple]] = [[] for _ in texts]
    if not found:
        return out
    text_of, a, b, n, starts = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((starts, n, b, a, text_of))
    text_of, a, b, n, starts = (x[order] for x in (text_of, a, b, n, starts))
    new = (np.diff(text_of) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0) | (np.diff(n) != 0)
    bounds = [0, *(np.flatnonzero(new) + 1).tolist(), len(starts)] if len(starts) else []
    for i, j in zip(bounds, bounds[1:]):
        out[text_of[i]].append((int(a[i]), int(b[i]), int(n[i]), starts[i:j].tolist()))
    return out


def _document_column(text: str, lengths: Sequence[int], keys: Broadcast) -> Column:
    """``n_words, windows`` of each text: the windows that may stand in the benchmark."""

    def scan(texts: list[bytes | None]) -> list[tuple]:
        codes, out, batch, n = _Codes(), [], [], 0
        for i, text in enumerate(texts):
            batch.append(plain_words(text))
            n += len(batch[-1])
            if n >= _BATCH_WORDS or i + 1 == len(texts):
                out += zip(map(len, batch), _candidates(batch, lengths, keys.value, codes))
                batch, n = [], 0
        return out

    return text_column(scan, f"struct<n_words:bigint,{_WINDOWS}>", text)


def _covered(windows: pa.Array) -> pa.Array:
    """The ranges of words that windows cover, those that touch or overlap made one."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    out = []
    for each in windows.to_pylist():
        if not each:
            out.append([])
            continue
        starts = np.concatenate([w["starts"] for w in each])
        stops = starts + np.repeat([w["words"] for w in each], [len(w["starts"]) for w in each])
        order = np.argsort(starts, kind="stable")
        starts, stops = starts[order], np.maximum.accumulate(stops[order])
        apart = np.flatnonzero(starts[1:] > stops[:-1])
        begins, ends = starts[np.append(0, apart + 1)], stops[np.append(apart, len(stops) - 1)]
        out.append([{"start": x, "stop": y} for x, y in zip(begins.tolist(), ends.tolist())])
    return pa.array(out, kind)


def _scanned(benchmark: DataFrame, keep: Sequence[Column], docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``keep, n_words, windows``, and the benchmark's windows with the ``items`` that hold them."""
    items = benchmark.select(F.struct(F.col("item_id").cast("string").alias("id")).alias("item"), _item_column("text").alias("f"))
    items = staged(items.select("item", "f.*").where("words > 0"), "benchmark")
    keys = sieve(items.select(F.explode("keys").alias("key")), F.col("key"))
    lengths = sorted(r["words"] for r in items.select("words").distinct().collect())  # ten at most
    holders = items.select("item", "words", F.inline("windows")).groupBy("a", "b", "words")
    holders = staged(holders.agg(F.array_sort(F.collect_set("item")).alias("items")), "windows")
    found = docs.select(*keep, _document_column("text", lengths, keys).alias("f")).select("*", "f.*").drop("f")
    return staged(found, "candidates"), holders


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans, item_ids``: which words of each document stand in a benchmark item too.

    Compared are :data:`WINDOW_WORDS` consecutive words of an item, or all words of
    an item with fewer.  ``spans`` are the document's covered ranges of words, the
    stop excluded; ``item_ids`` are the distinct ids, as strings, of the items found there.
    Null and blank texts have no words.  Repeated rows are returned as often as
    they occur; other columns are ignored.

    Texts are read once and never shuffled, only fingerprints of windows that hold a hash kept by the benchmark too.
    """
    found, holders = _scanned(benchmark, [F.col("doc_id"), F.monotonically_increasing_id().alias("row")], docs)
    windows = found.where(F.size("windows") > 0).select("doc_id", "row", "n_words", F.inline("windows"))
    hits = windows.join(holders, ["a", "b", "words"], "left").groupBy("doc_id", "row", "n_words").agg(
        F.collect_list(F.when(F.col("items").isNotNull(), F.struct("words", "starts"))).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("items")))["id"].alias("item_ids"),
    )
    spans = "array<struct<start:bigint,stop:bigint>>"
    hits = hits.select("doc_id", "n_words", arrow_udf(_covered, spans)("windows").alias("spans"), "item_ids")
    none = F.array().cast(spans).alias("spans"), F.array().cast("array<string>").alias("item_ids")
    return found.where(F.size("windows") == 0).select("doc_id", "n_words", *none).union(hits)


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text shares no window with the benchmark."""

    def marks(text: Column) -> list[Column]:
        return [F.xxhash64(text), F.hash(text)]

    keep = [c.alias(name) for c, name in zip(marks(F.col("text")), ("long_mark", "mark"))]
    found, holders = _scanned(benchmark, keep, docs)
    windows = found.select("long_mark", "mark", F.inline("windows"))
    shared = windows.join(holders, ["a", "b", "words"], "left_semi").select("long_mark", "mark").distinct()
    # Written first, so that Spark knows its size when it chooses how to join.
    shared = staged(shared, "overlapping")
    long_mark, mark = marks(docs["text"])
    return docs.join(shared, (long_mark == shared["long_mark"]) & (mark == shared["mark"]), "left_anti")
