"""Mixing sources to target weights over the course of a training run.

Each source has a weight that changes linearly from the start of training to
its end.  The mean weights decide how many words each source gives; the
schedule decides when.  A document's words take up a stretch of its source's
demand.  Finding the time at which the demand reaches that stretch gives the
document's training position, and sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged

#: Parts into which every source is cut to add up its words, whatever its size.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """``sources`` with ``target``: words to take of each, ``share`` times all words in total.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    Targets are in proportion to the weights, but stop at ``most_repeats`` times
    a source's size; what they leave is shared among the others again.  A level
    ``target / weight`` common to all uncapped sources solves this: taking the
    sources in the order in which they reach their caps, it is the highest of the levels
    that result from capping the first few.
    """
    cap = F.col("source_size") * most_repeats
    first = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    capped = F.coalesce(F.sum(cap).over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = sources.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
    levels = levels.withColumn("level", (F.col("total") - capped) / open_weight)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).drop("total", "level")


def _position(demand: Column, target: Column) -> Column:
    """Time from 0 to 1 at which a source has given ``demand`` words: the inverse of its integrated weight."""
    start, end = F.col("start_weight"), F.col("end_weight")
    # A source without words has no demand to invert.
    area = F.least(F.try_divide(demand, target), F.lit(1.0)) * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * area, F.lit(0.0)))
    return F.when(start + root > 0, 2 * area / (start + root)).otherwise(F.lit(0.0))


def mix_sources(docs: DataFrame, schedule: DataFrame, share: float = 1.0, most_repeats: int = 2) -> DataFrame:
    """Which words of each document the mix takes, and when.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``schedule`` has ``source``, ``start_weight`` and ``end_weight``; a source
    without a row there is left out of the mix.  A null source is a source of its own.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size,
    target, taken, passes``.  ``size`` counts words; ``target`` is what the
    source gives in total; ``taken`` counts the document's words in the mix,
    repeats included.  Sources are taken in the order of a hash of the id, over
    and over until the target is met, to the word.  ``passes`` lists the training
    ``position`` (0 to 1) and the number of ``words`` of each time a document is taken.
    Documents without words are taken 0 times.
    """
    weighed = schedule.select(
        _source_key(F.col("source")).alias("source_key"),
        F.col("start_weight").cast("double"),
        F.col("end_weight").cast("double"),
        ((F.col("start_weight") + F.col("end_weight")) / 2).cast("double").alias("weight"),
    ).where("weight > 0")
    order = F.xxhash64("doc_id")
    sized = staged(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            _source_key(F.col("source")).alias("source_key"),
            order.alias("order"),
            F.pmod(order, F.lit(PARTS)).alias("part"),
        ),
        "sizes",
    )
    parts = staged(sized.groupBy("source_key", "part").agg(F.sum("size").alias("part_size")), "source-parts")
    sources = parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sources.join(weighed, "source_key"), share, most_repeats)
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).join(
        sources.join(targets.drop("source_size"), "source_key", "left"), "source_key"
    )
    in_part = Window.partitionBy("source_key", "part").orderBy("order", "doc_id", "size")
    placed = sized.join(parts, ["source_key", "part"]).withColumn(
        "before",
        F.col("before_part") + F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
    )
    target = F.coalesce("target", F.lit(0.0))
    passes = []
    for n in range(most_repeats):
        start = F.col("before") + F.col("source_size") * n
        words = F.greatest(F.least(F.round(target).cast("bigint") - start, F.col("size")), F.lit(0))
        passes.append(F.struct(_position(start + words / 2, target).alias("position"), words.alias("words")))
    return placed.withColumn("passes", F.filter(F.array(*passes), lambda p: p["words"] > 0)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        target.alias("target"),
        F.aggregate("passes", F.lit(0).cast("bigint"), lambda n, p: n + p["words"]).alias("taken"),
        "passes",
    )


def in_training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as a training run reads them: in order of position, each as often as the mix takes it.

    Documents stay whole: one that the mix takes in part is read if at least half of it is taken.
    Rows that repeat a ``doc_id``, null included, are read at the same positions.
    """
    whole = F.filter("passes", lambda p: 2 * p["words"] >= F.col("size"))
    passes = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(whole).alias("passes"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    # The passes grow with the corpus, so they are merged with it at every size, never broadcast.
    rows = rows.join(passes.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return (
        rows.select("row", "taken_id", F.explode("passes.position").alias("position"))
        .orderBy("position", "taken_id")
        .select("row.*")
    )


def alternating_schedule(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """A schedule that gives the sources, in order of their names, ``weights`` in turn; a null source comes last.

    All sources start with the mean weight and drift apart evenly, so that each has its own weight on average.
    """
    mean = sum(weights) / len(weights)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), number % len(weights) + 1)
    start = F.least(F.lit(mean), 2 * weight)
    return docs.select("source").distinct().select(
        "source", start.alias("start_weight"), (2 * weight - start).alias("end_weight")
    )
