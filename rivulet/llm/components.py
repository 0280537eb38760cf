"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged

#: Parts into which a node's links are split, so that a node linked to most others doesn't fill one task.
_SALTS = 8


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (``u, v``) with ``m``, the smallest of ``u`` and all its ``v``."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return links.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(_SALTS)).cast("int")).join(least, ["u", "salt"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, bigint) but the components' smallest.

    ``component`` is the smallest node reachable.  Each round hangs every node's
    larger neighbours on its smallest one, then does the same among smaller
    neighbours, until only stars are left; the number of rounds grows with the
    logarithm of the number of nodes.  Rounds are written to the shared
    checkpoint folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = found
        both = pairs.union(pairs.select("v", "u"))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _with_least(larger)
        hung = smaller.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        pairs = staged(
            hung.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct(), "links"
        )
