"""Exact top-k search by inner product, with a three-phase uniform threshold.

A score is the sum of partial scores over slices of the components.  If a vector
scores at least ``t`` in total, one of its ``m`` slices scores at least ``t / m``.
So the search needs three phases:

1. Every block of vectors lists the best partial scores of each slice.  The
   full scores of the vectors listed give each query a safe cutoff: ``k``
   vectors reach it already.
2. With the cutoffs at hand, each block collects the entries whose partial score
   reaches the cutoff's share in some slice.
3. The remaining partial scores of these entries are added up, and those that
   reach the cutoff are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged

SLICES = 4
#: Vectors and queries that meet in one task.
BLOCK_ROWS = 8192
_TILE = 128
#: Up to this size, sums of products of whole numbers are exact in doubles.
_EXACT = float(1 << 53)


def scaled_components(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null where the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled with zeros up to ``width``."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    flat = np.asarray(vectors.flatten())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _width(*tables: pa.Table) -> int:
    return max([1, *(int(n) for t in tables if len(t) for n in [np.max(t["vector"].combine_chunks().value_lengths())])])


def _tiles(queries: pa.Table, vectors: pa.Table, slices: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some queries at a time: partial scores by slice, query and vector, and where a vector is the query's own."""
    width = _width(queries, vectors)
    q, v = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    if float(np.abs(q).max()) * float(np.abs(v).max()) * width < _EXACT:
        q, v = q.astype(np.float64), v.astype(np.float64)
    cuts = np.linspace(0, width, slices + 1).round().astype(int)
    query_ids, ids = np.asarray(queries["vec_id"]), np.asarray(vectors["vec_id"])
    for i in range(0, len(q), _TILE):
        at = slice(i, i + _TILE)
        parts = np.stack([q[at, a:b] @ v[:, a:b].T for a, b in zip(cuts, cuts[1:])])
        yield at, parts, query_ids[at, None] == ids[None, :]


_FIRST = "query_id bigint, scores array<bigint>"
_RANKED = "query_id bigint, vec_id bigint, score bigint"


def _cutoff_lists(k: int, slices: int):
    """Phase 1: per query, the best full scores among the vectors that lead a slice's list."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(vectors):
            n = min(k + 1, len(vectors))  # one more, since the query's own row may be on the list
            for _, parts, own in _tiles(queries, vectors, slices):
                total = parts.sum(0)
                listed = np.zeros(own.shape, bool)
                for part in parts:
                    np.put_along_axis(listed, np.argpartition(-part, n - 1, 1)[:, :n], True, 1)
                listed &= ~own
                out += [np.sort(t[x])[::-1][:k].astype(np.int64) for t, x in zip(total, listed)]
        ids = queries["vec_id"] if out else pa.array([], pa.int64())
        return pa.table({"query_id": ids, "scores": pa.array(out, pa.list_(pa.int64()))})

    return run


def _ranked(k: int, slices: int):
    """Phases 2 and 3: the best ``k`` of the vectors that can reach each query's cutoff."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if len(queries) and len(vectors):
            ids, query_ids = np.asarray(vectors["vec_id"]), np.asarray(queries["vec_id"])
            cutoffs = queries["cutoff"].to_numpy(zero_copy_only=False).astype(np.float64)  # NaN: no cutoff
            cutoffs = np.where(np.isnan(cutoffs), -np.inf, cutoffs)
            for at, parts, own in _tiles(queries, vectors, slices):
                cutoff = cutoffs[at, None] - 1e-6 * np.abs(cutoffs[at, None])  # a little low, against rounding
                q, v = np.nonzero((parts >= cutoff / slices).any(0) & ~own)
                score = sum(part[q, v] for part in parts)
                keep = score >= cutoff[q, 0]
                q, v, score = q[keep], v[keep], score[keep].astype(np.int64)
                order = np.lexsort((ids[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                q, v, score = q[rank < k], v[rank < k], score[rank < k]
                found.append((query_ids[at][q], ids[v], score))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, slices: int = SLICES) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers;
    other columns are ignored.  Rows with a null id or vector take no part.
    A query isn't compared with rows of its own id.  Repeated rows of
    ``vectors`` count each; a repeated query id is searched once, by its largest
    vector.  Shorter vectors count as if filled up with zeros.  Scores must fit in 64 bits.

    Queries and vectors meet in blocks of bounded size, every block of one with
    every block of the other.
    """
    vectors = staged(vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    queries = staged(queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries")
    n_rows, n_queries = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (vectors, queries))

    def blocks(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_other - 1).cast("bigint")))
        )

    placed = blocks(vectors, "v", n_rows, "q", n_queries).groupBy("q", "v")
    lists = (
        blocks(queries, "q", n_queries, "v", n_rows)
        .groupBy("q", "v")
        .cogroup(placed)
        .applyInArrow(_cutoff_lists(k, slices), _FIRST)
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (
        lists.select("query_id", F.explode("scores").alias("score"))
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    )
    ranked = (
        blocks(queries.join(cutoffs, "vec_id", "left"), "q", n_queries, "v", n_rows)
        .groupBy("q", "v")
        .cogroup(placed)
        .applyInArrow(_ranked(k, slices), _RANKED)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        ranked.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

