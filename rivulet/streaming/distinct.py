"""Rows of a stream that are new, however long ago their like arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_distinct(
    rows: DataFrame, same: Sequence[str] = ("id", "timestamp", "temperature"), order_by: str = "seq"
) -> DataFrame:
    """``order_by`` and the ``same`` columns of each distinct row, in the micro-batch in which it first arrives.

    Rows are alike if all ``same`` columns agree: null with null, NaN with NaN, -0.0
    with 0.0.  Of several in one micro-batch the lowest by ``order_by`` is returned, unchanged.
    Write the result in update mode.  The checkpoint keeps one small state row
    for every distinct row, for good, so use the RocksDB state store.

    Streams can drop duplicates by themselves, but then any row of a micro-batch may stay.
    Here a grouping picks the row and remembers in which micro-batches its like arrived,
    by their start times: those seen only in the present one are new.
    """
    now = F.current_timestamp()
    timed = rows.select(order_by, *same, now.alias("batch_time"))
    found = timed.groupBy(*[F.col(c).alias(f"same_{c}") for c in same]).agg(
        F.min(order_by).alias(order_by),
        *[F.min_by(c, order_by).alias(c) for c in same],
        F.min("batch_time").alias("first_time"),
        F.max("batch_time").alias("last_time"),
    )
    return found.where((F.col("first_time") == now) & (F.col("last_time") == now)).select(order_by, *same)
