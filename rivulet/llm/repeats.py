"""Removal of passages that repeat anywhere in a corpus, to the byte, after prefix-free parsing.

The smallest rolling hash within reach is a trigger, and triggers cut texts into
phrases wherever they stand, so equal passages are cut alike.  All passages that
begin in one phrase share the text after its trigger, the core.  If a core occurs once, none of
them repeats.  If the phrase with all that its passages cover, the context, occurs again, all of
them do.  Only where one core stands in several contexts are passages compared
one by one, in one phrase for each context.  Unique text drops out with its
cores, and text that repeats often shrinks to a dictionary of its phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from rivulet.llm.common import staged
from rivulet.llm.sieve import sieve, which_pass

#: Shortest passage, in bytes.
LENGTH = 400
#: Bytes from the start of a passage within which its trigger lies, a power of two.
REACH = 64
_PLACE = np.uint64((1 << 40) - 1)


class _RollingHash:
    """Polynomial hashes of parts of a text, modulo 2^64."""

    def __init__(self, seed: int):
        random = np.random.Generator(np.random.PCG64(seed))
        self.codes = random.integers(0, 1 << 64, 256, np.uint64)
        self.base = int(random.integers(0, 1 << 64, dtype=np.uint64)) | 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, text: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function that gives the hashes of the parts from ``start`` to ``stop``."""
        if len(text) >= len(self.powers):
            size = 2 * len(text) + 1
            bases = np.full((2, size), [[self.base], [pow(self.base, -1, 1 << 64)]], np.uint64)
            bases[:, 0] = 1
            self.powers, self.inverses = np.cumprod(bases, axis=1, dtype=np.uint64)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.codes[np.frombuffer(text, np.uint8)] * self.powers[: len(text)], out=sums[1:])

        def part(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            found = (sums[stop] - sums[start]) * self.inverses[start]
            return (found ^ found >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)

        return part


_HASH = _RollingHash(1)


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, stop, trigger`` of each phrase: the passages that begin from start to stop share a trigger."""
    last = len(text) - length + 1
    if last <= 0:
        return (np.zeros(0, np.int64),) * 3
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=1) * np.uint64(0xD6E8FEB86659FD93)
    least = eight & ~_PLACE | np.arange(len(eight), dtype=np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    triggers = (least[:last] & _PLACE).astype(np.int64)
    cuts = np.flatnonzero(np.diff(triggers)) + 1
    start = np.concatenate([[0], cuts])
    return start, np.append(cuts, last), triggers[start]


def _found(names: str, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names.split())


def _cores(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in batch["text"].to_pylist():
                _, _, trigger = phrases(text, length)
                if len(trigger):
                    parts.append((_HASH.of(text)(trigger, trigger + length - REACH),))
            if parts:
                yield _found("core", parts)

    return run


def _contexts(length: int, repeated: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for t1, t2, text in zip(*(batch[c].to_pylist() for c in ("t1", "t2", "text"))):
                start, stop, trigger = phrases(text, length)
                if not len(start):
                    continue
                hashed = _HASH.of(text)
                core = hashed(trigger, trigger + length - REACH)
                may = which_pass(repeated.value, core)
                if may.any():
                    start, stop, core = start[may], stop[may], core[may]
                    key = np.full(len(start), t1), np.full(len(start), t2)
                    parts.append((*key, start, stop, core, hashed(start, stop + length - 1)))
            if parts:
                yield _found("t1 t2 start stop core context", parts)

    return run


def _passages(length: int):
    """Every passage that begins in the listed phrases, by core and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for t1, t2, text, listed in zip(*(batch[c].to_pylist() for c in ("t1", "t2", "text", "phrases"))):
                start = np.concatenate([np.arange(p["start"], p["stop"]) for p in listed])
                sizes = [p["stop"] - p["start"] for p in listed]
                core, known = (np.repeat([p[c] for p in listed], sizes).astype(np.int64) for c in ("core", "known"))
                key = np.full(len(start), t1), np.full(len(start), t2)
                parts.append((*key, start, known, core, _HASH.of(text)(start, start + length)))
            yield _found("t1 t2 start known core passage", parts)

    return run


def _may_hold(bits: Broadcast, key: Column) -> Column:
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(which_pass(bits.value, keys.to_numpy().view(np.uint64)))

    test.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    return arrow_udf(test, "boolean")(key)


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``t1, t2, start, stop``: the stretches of each text from which all passages of ``length`` bytes repeat.

    ``texts`` has a ``text`` (binary) and its key ``t1, t2``, equal for equal texts; texts may occur more than once.
    """
    cores = texts.select("text").mapInArrow(_cores(length), "core bigint")
    repeated = sieve(cores.groupBy("core").count().where("count > 1"), F.col("core"))
    names = ["t1", "t2", "start", "stop", "core"]
    contexts = texts.mapInArrow(_contexts(length, repeated), ", ".join(f"{c} bigint" for c in [*names, "context"]))
    contexts = staged(contexts, "contexts")
    of_phrase = [F.first(c).alias(c) for c in ("t1", "t2", "start", "stop")]
    classes = staged(contexts.groupBy("core", "context").agg(F.count("*").alias("n"), *of_phrase), "phrases")
    whole = contexts.join(classes.where("n > 1").select("core", "context"), ["core", "context"]).select(*names[:4])

    several = classes.groupBy("core").count().where("count > 1").select("core")
    open_phrases = staged(classes.join(several, "core").withColumn("known", F.col("n") > 1), "open-phrases")
    listed = open_phrases.groupBy("t1", "t2").agg(F.collect_list(F.struct("start", "stop", "core", "known")).alias("phrases"))
    needed = texts.where(_may_hold(sieve(open_phrases, F.col("t1")), F.col("t1")))
    needed = needed.groupBy("t1", "t2").agg(F.first("text").alias("text"))
    passages = needed.join(listed, ["t1", "t2"]).mapInArrow(
        _passages(length), "t1 bigint, t2 bigint, start bigint, known bigint, core bigint, passage bigint"
    )
    passages = staged(passages, "passages")
    again = passages.groupBy("core", "passage").count().where("count > 1").select("core", "passage")
    single = passages.where("known = 0").join(again, ["core", "passage"])
    return whole.union(single.select("t1", "t2", "start", F.col("start") + 1))


def _cut(length: int):
    """The merged spans that passages cover, and the text without them."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    kind = pa.struct([("spans", spans), ("kept", pa.binary())])

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        results = []
        for text, starts in zip(texts.to_pylist(), found.to_pylist()):
            merged: list[list[int]] = []
            for s in sorted((s["start"], s["stop"] + length - 1) for s in starts or ()):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append(list(s))
            edges = [0, *(e for s in merged for e in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            results.append({"spans": [dict(zip(("start", "stop"), s)) for s in merged], "kept": kept})
        return pa.array(results, kind)

    cut.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    return arrow_udf(cut, "spans array<struct<start:bigint,stop:bigint>>, kept binary")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: every text without the passages that occur again, in it or in another.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are taken as UTF-8 bytes.  A passage is
    any ``length`` bytes (72 or more); all its occurrences go, the first one too, and occurrences may overlap.  ``spans`` are the
    longest stretches removed, from ``start`` up to ``stop``, and ``kept`` (binary) is what is left.  Null texts
    count as empty, texts shorter than a passage stay whole, and of texts that occur twice nothing is left if they
    are longer.  Every row of ``docs`` gives one row, those with equal or null ids too.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"))
    starts = staged(repeated_starts(keyed.select("t1", "t2", "text"), length).distinct(), "repeats")
    found = starts.groupBy("t1", "t2").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    # Only texts that may have repeats move to meet them.
    marked = keyed.withColumn("hit", _may_hold(sieve(starts, F.col("t1")), F.col("t1")))
    hit = marked.where("hit").join(found, ["t1", "t2"], "left")
    cut = hit.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), _cut(length)("text", "found").alias("cut"))
    whole = marked.where("NOT hit").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.array().cast("array<struct<start:bigint,stop:bigint>>").alias("spans"),
        F.col("text").alias("kept"),
    )
    return whole.union(cut.select("doc_id", "n_bytes", "cut.spans", "cut.kept"))
