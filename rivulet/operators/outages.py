"""Periods in which a key sent nothing, from times that arrive in any order.

Times are kept as the first and last one of every period of fixed length.  Two times of one period are less than its
length apart, so every longer silence runs from the last time of a period to the first of the next that has any.
First and last times can be corrected by a late record, and their number doesn't grow with that of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_periods(records: DataFrame, limit_seconds: int, key: str = "id", time: str = "time") -> DataFrame:
    """``key, period, first_time, last_time``: for each period of ``limit_seconds`` in which a key has records.

    Works on batches and, in update mode, on streams.
    """
    period = F.floor(F.unix_micros(time) / (limit_seconds * 1_000_000)).alias("period")
    return records.groupBy(key, period).agg(F.min(time).alias("first_time"), F.max(time).alias("last_time"))


def outages(periods: DataFrame, limit_seconds: int, key: str = "id") -> DataFrame:
    """``key, silent_from, silent_to``: each silence of a key that lasts longer than ``limit_seconds``.

    ``periods`` come from :func:`active_periods` with the same limit.  A silence that still lasts at the newest time of all
    keys has a null ``silent_to``.  Rows with a null key tell the time, but have no silences.
    """
    newest = periods.agg(F.max("last_time")).first()[0]
    along = Window.partitionBy(key).orderBy("period")
    steps = periods.where(F.col(key).isNotNull()).select(
        key, F.col("last_time").alias("silent_from"), F.lead("first_time").over(along).alias("silent_to")
    )

    until = F.coalesce("silent_to", F.lit(newest).cast("timestamp"))
    return steps.where(F.unix_micros(until) - F.unix_micros("silent_from") > limit_seconds * 1_000_000)
