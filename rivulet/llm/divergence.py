"""How far the sources of each language differ in the words they use, by cube partitioning.

Comparing all sources of a language term by term is a cube of (source, source,
term).  It is cut into cells of two blocks of sources and one block of terms.
Each source's terms are cut into slices, a slice is copied to every cell that
needs it, a task works out a cell's share of the divergences, and the shares are
added up along the terms.  No task holds a whole source or a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged
from rivulet.llm.sieve import KnownWords, sieve

#: Sources and terms along the edges of a cell: a task holds two blocks of sources by one of terms.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 32, 1 << 11
#: A share of 1, in whole numbers.
UNIT = 1_000_000_000
#: Counts are handed on once a task has so many of them.
_MOST_HELD = 400_000
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64())])


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and of all non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def _counts(docs: DataFrame, common: Broadcast | None = None) -> DataFrame:
    """``lang, source, term, n``: how many documents of a language hold a term (with an empty source).

    With ``common``: how often each source has a term that may be common, and a row with an empty term for each source.
    """

    known: dict[str, KnownWords] = {}

    def handed_on(counts: dict[tuple[str, str], Counter]) -> pa.RecordBatch:
        langs, sources, terms, numbers = [], [], [], []
        for (lang, source), found in counts.items():
            if common is not None:
                if lang not in known:
                    known[lang] = KnownWords(lang, common)
                may = known[lang]
                found = {term: n for term, n in found.items() if may[term]} | {b"": 0}
            langs += [lang] * len(found)
            sources += [source] * len(found)
            terms += found.keys()
            numbers += found.values()
        columns = (langs, sources, terms, numbers)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        seen = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = terms_of(text)
                if common is None:
                    counts[lang, ""].update(set(terms))
                else:
                    counts[lang, source].update(terms)
                seen += len(terms)
                if seen > _MOST_HELD:
                    seen = 0
                    if sum(map(len, counts.values())) > _MOST_HELD:
                        yield handed_on(counts)
                        counts.clear()
        if counts:
            yield handed_on(counts)

    found = docs.mapInArrow(run, "lang string, source string, term string, n bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole numbers, worked out exactly."""
    of = (total + 2 * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", (count + 2).cast("decimal(20,0)") * UNIT, of)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """:func:`_difference` of whole arrays."""
    squares, sums = (p - q) ** 2, p + q
    if squares.size and squares.max() < 1 << 53:  # floating-point division is as exact here, and much faster
        return np.floor(squares / sums).astype(np.int64)
    return squares // sums


def _cell(key: tuple[pa.Scalar, ...], slices: pa.Table) -> pa.Table:
    """What one block of terms adds to the divergence of each pair of sources from two blocks."""
    lang, first, second, _ = (k.as_py() for k in key)
    sources, blocks = slices["source"].to_pylist(), slices["block"].to_pylist()
    shares = np.repeat(slices["rest"].to_numpy()[:, None], slices["size"][0].as_py(), axis=1)
    for row, places, found in zip(shares, slices["places"], slices["shares"]):
        row[places.values.to_numpy()] = found.values.to_numpy()
    pairs = []
    for i in (i for i, block in enumerate(blocks) if block == first):
        others = [j for j, block in enumerate(blocks) if block == second and (first != second or j > i)]
        p, q = shares[i], shares[others]
        values = _differences(p, q).sum(axis=1)
        # Sorted, so that all shares of a pair are added up, in whatever order a task got its sources.
        pairs += [(lang, *sorted((sources[i], sources[j])), value) for j, value in zip(others, values.tolist())]
    return pa.Table.from_pylist([dict(zip(_PAIRS.names, pair)) for pair in pairs], _PAIRS)


_PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _slices(groups: DataFrame, shares: DataFrame, terms: DataFrame) -> DataFrame:
    """Every source's slice of each part of the vocabulary, once for each cell that needs it."""
    by_lang = Window.partitionBy("lang")
    number = F.row_number().over(by_lang.orderBy("source")) - 1
    numbered = groups.withColumns(
        {
            "block": F.floor(number / SOURCES_PER_BLOCK),
            "last_block": F.floor((F.count("*").over(by_lang) - 1) / SOURCES_PER_BLOCK),
        }
    )
    # Only now cut into parts: in one step with the numbers, parts would be counted as sources.
    numbered = numbered.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    # Every source has a slice in every part of the vocabulary: terms that it lacks count too.
    found = shares.groupBy("lang", "source", "part").agg(F.collect_list(F.struct("place", "share")).alias("found"))
    sizes = terms.groupBy("lang", "part").agg(F.count("*").alias("size"))
    slices = numbered.join(found, ["lang", "source", "part"], "left").join(sizes, ["lang", "part"], "left")
    found = F.coalesce("found", F.array().cast("array<struct<place:int,share:bigint>>"))
    return slices.select(
        "lang",
        "source",
        "part",
        "block",
        "rest",
        F.coalesce("size", F.lit(0)).alias("size"),
        found["place"].alias("places"),
        found["share"].alias("shares"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), "last_block")).alias("other"),
    ).withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})


def _divergences(slices: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every source and every other source of its language."""
    partial = slices.groupBy("lang", "first", "second", "part").applyInArrow(
        _cell, "lang string, source string, item string, value bigint"
    )
    sums = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source's use of words lies from the other sources of its language, and by which terms it stands out.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored and nulls read as empty.  A language's
    vocabulary are the terms that at least ``min_docs`` of its documents hold.  ``p``, a term's share in a source, is
    smoothed by two further occurrences of each term and counted in billionths, and two shares differ by
    ``(p - q)^2 / (p + q)``, rounded down.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every other source of the language as
    ``item``, with the sum of differences over the vocabulary, the most distant first.  Part ``term`` has the
    ``top_terms`` terms that the source uses most above the language as a whole.  A source without text has shares
    as if it used all terms alike; a language without vocabulary has distances of 0 and no terms.
    """
    empty = F.lit("")
    texts = docs.select(*(F.coalesce(c, empty).alias(c) for c in ("lang", "source")), F.coalesce("text", empty).cast("binary").alias("text"))
    key = F.xxhash64(F.concat_ws(" ", "lang", "term"))
    known = staged(_counts(texts).where(F.col("n") >= min_docs).select("lang", "term"), "vocabulary")
    counts = staged(_counts(texts, sieve(known, key)), "term-counts")

    vocabulary = known.groupBy("lang").agg(F.count("*").alias("terms"))
    used = counts.join(known, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
    groups = groups.join(vocabulary, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")
    )
    parts = F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1))
    # With neither words nor vocabulary there is nothing to share out.
    rest = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(F.lit(0))
    groups = staged(groups.withColumns({"parts": parts, "rest": rest}), "sources")

    of_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.max("terms").alias("terms"), F.max("parts").alias("parts"))
    terms = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(of_lang, "lang")
    terms = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts")))
    place = F.row_number().over(Window.partitionBy("lang", "part").orderBy("term")) - 1
    usual = _share(F.col("n"), F.col("lang_total"), F.col("terms"))
    terms = staged(terms.select("lang", "term", "part", place.alias("place"), usual.alias("usual")), "terms")
    shares = counts.join(terms, ["lang", "term"]).join(groups.select("lang", "source", "total", "terms"), ["lang", "source"])
    shares = staged(shares.withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"))), "shares")

    apart = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _divergences(_slices(groups, shares, terms)).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(apart)})
    above = shares.where("n > 0 AND share > usual").select(
        "lang", "source", F.col("term").alias("item"), _difference(F.col("share"), F.col("usual")).alias("value")
    )
    above = above.withColumns({"part": F.lit("term"), "rank": F.row_number().over(apart)}).where(F.col("rank") <= top_terms)
    return pairs.unionByName(above).select("lang", "source", "part", "item", "value", "rank")
