"""Placing documents in shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own.  The
shards take turns, each claiming the first slot on its list that is still free,
until all are taken.  Shards so get equal numbers of slots, and when one joins
or leaves, most slots keep their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime well above the number of shards; slots per shard then differ by one at most.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it; ``size`` must be a prime above their number."""
    if not shards or len(shards) >= size or len(set(shards)) < len(shards):
        raise ValueError("give distinct shards, at least one and fewer than slots")
    if any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime, not {size}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    skips = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for i in range(min(len(shards), free)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + skips[i]) % size
            table[at[i]] = i
        free -= min(len(shards), free)
    return table


def place_in_shards(docs: DataFrame, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with ``shard``, the name of the shard that holds it; a column of that name is replaced.

    A document's slot is a hash of its ``doc_id``, so rows with the same id share
    a shard, null ids included.  The table has ``size`` rows, whatever the number
    of documents, and is broadcast.
    """
    spark = docs.sparkSession
    table = spark.sql(
        "SELECT posexplode(from_json(:slots, 'array<int>')) AS (slot, number)",
        args={"slots": str(lookup_table(shards, size))},
    )
    names = spark.sql(
        "SELECT posexplode(split(:names, '\\n')) AS (number, shard)", args={"names": "\n".join(shards)}
    )
    table = table.join(F.broadcast(names), "number").select("slot", "shard")
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c != "shard")).alias("row"),
        F.pmod(F.xxhash64("doc_id"), F.lit(size)).cast("int").alias("slot"),
    )
    return rows.join(F.broadcast(table), "slot").select("row.*", "shard")
