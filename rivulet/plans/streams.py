"""Streaming jobs over typed readings: rolling aggregates, upserted state, routed tables.

Every job writes through a checkpointed sink, so a stopped query restarted
on the same checkpoint neither loses nor repeats rows: file sinks commit
through their log, ``foreachBatch`` outputs overwrite their own
``batch=<id>`` folder, and per-key state lives in the state store.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators.keyed import latest_reduce
from rivulet.operators.routing import side_output, tag_by_threshold
from rivulet.plans.common import READINGS_COLUMNS, READINGS_SCHEMA, table_as_stream
from rivulet.plans.readings import LATEST_REDUCE_SQL
from rivulet.sinks.tables import append_to_files, batch_outputs_writer, read_batch_table, read_upserted, upsert_writer
from rivulet.sources.seq_range import seq_range_stream
from rivulet.streaming.distinct import stream_distinct
from rivulet.streaming.episodes import stream_warning_episodes
from rivulet.streaming.fold import Fold, Record, stream_rolling_fold
from rivulet.streaming.rolling import (
    stream_rolling_count,
    stream_rolling_max,
    stream_rolling_reduce,
    stream_rolling_sum,
)
from rivulet.streaming.run import new_run_folder, run_available

STREAM_LATEST_REDUCE_SQL = LATEST_REDUCE_SQL


def readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_as_stream(spark, data_dir, "sensor_readings", READINGS_SCHEMA)


def _rolling(spark: SparkSession, data_dir: str, name: str, op) -> DataFrame:
    run = new_run_folder(spark, name)
    run_available(append_to_files(op(readings_stream(spark, data_dir)), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_rolling_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every streamed reading, its sensor's number of readings so far."""
    return _rolling(spark, data_dir, "stream_rolling_count", stream_rolling_count)


def stream_rolling_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every streamed reading, its sensor's highest temperature so far with the first timestamp."""
    return _rolling(spark, data_dir, "stream_rolling_max", stream_rolling_max)


def stream_rolling_reduce_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every streamed reading, its own timestamp and its sensor's highest temperature so far."""
    return _rolling(spark, data_dir, "stream_rolling_reduce", stream_rolling_reduce)


def stream_rolling_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every streamed reading, its sensor's sum of temperatures so far (nulls skipped)."""
    return _rolling(spark, data_dir, "stream_rolling_sum", stream_rolling_sum)


def smoothing(weight: float = 0.1) -> Fold:
    """A fold whose field ``smoothed`` follows the temperature, each finite one counting with ``weight``."""

    def smooth(result: Record | None, new: Record) -> Record:
        before, t = result and result["smoothed"], new["temperature"]
        if t is None or not math.isfinite(t):
            return {"smoothed": before}
        return {"smoothed": t if before is None else (1 - weight) * before + weight * t}

    return smooth


def fold_job(readings: DataFrame, fold: Fold, result: str, out_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer appending every reading with its sensor's result of a user's fold; started again, it goes on from there."""
    return append_to_files(stream_rolling_fold(readings, fold, result), out_path, checkpoint)


def stream_smoothed_temperatures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every streamed reading, its sensor's temperature smoothed over all readings so far."""
    run = new_run_folder(spark, "stream_smoothed_temperatures")
    run_available(fold_job(readings_stream(spark, data_dir), smoothing(), "smoothed double", f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("seq", "id", "timestamp", "smoothed")


def latest_reduce_upserts(readings: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer upserting, per micro-batch, the sensors it touched: last-arrived timestamp and maximum."""
    return (
        latest_reduce(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(table_path))
    )


def stream_latest_reduce_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state table of each sensor's latest timestamp and maximum, after the whole stream."""
    run = new_run_folder(spark, "stream_latest_reduce_upsert")
    run_available(latest_reduce_upserts(readings_stream(spark, data_dir), f"{run}/state", f"{run}/checkpoint"))
    return read_upserted(spark, f"{run}/state", "id")


def split_to_tables(readings: DataFrame, root: str, checkpoint: str, threshold: float = 30.0) -> DataStreamWriter:
    """A writer routing each micro-batch into ``main``, ``low`` and ``high`` tables under ``root``."""
    cols = [*READINGS_COLUMNS, "tag"]
    outputs = {
        "main": (f"{root}/main", lambda b: tag_by_threshold(b, threshold).select(*cols)),
        "low": (f"{root}/low", lambda b: side_output(tag_by_threshold(b, threshold), "low").select(*cols)),
        "high": (f"{root}/high", lambda b: side_output(tag_by_threshold(b, threshold), "high").select(*cols)),
    }
    return readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_outputs_writer(outputs))


def stream_split_to_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed readings into main, low and high tables; return the main table."""
    run = new_run_folder(spark, "stream_split_to_tables")
    run_available(split_to_tables(readings_stream(spark, data_dir), f"{run}/tables", f"{run}/checkpoint"))
    return read_batch_table(spark, f"{run}/tables/main")


STREAM_WARNING_EPISODES_SQL = """
WITH r AS (
  SELECT id, seq, temperature, count(*) FILTER (WHERE temperature < 30) OVER (PARTITION BY id ORDER BY seq) AS lows,
         count(*) FILTER (WHERE temperature < 30) OVER (PARTITION BY id) AS all_lows
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS readings,
       max(temperature) AS temperature, lows < all_lows AS ended
FROM r WHERE temperature >= 30 GROUP BY id, lows, all_lows
"""


def warning_episodes_job(readings: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer upserting the warning episodes that each micro-batch starts, prolongs or ends."""
    return (
        stream_warning_episodes(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(table_path))
    )


def stream_warning_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's warning episodes, open ones included, after the whole stream."""
    run = new_run_folder(spark, "stream_warning_episodes")
    run_available(warning_episodes_job(readings_stream(spark, data_dir), f"{run}/episodes", f"{run}/checkpoint"))
    return read_upserted(spark, f"{run}/episodes", "first_seq").select(
        "id", "first_seq", "last_seq", "readings", "temperature", "ended"
    )


STREAM_DISTINCT_READINGS_SQL = """
SELECT min(seq) AS seq, id, "timestamp", arg_min_null(temperature, seq) AS temperature
FROM sensor_readings GROUP BY id, "timestamp", temperature + 0.0
"""


def distinct_readings_job(readings: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer appending to a table the readings that never arrived before, in this run or an earlier one."""
    return (
        stream_distinct(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(table_path))
    )


def stream_distinct_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading once, as it first arrived, although some are delivered again."""
    run = new_run_folder(spark, "stream_distinct_readings")
    run_available(distinct_readings_job(readings_stream(spark, data_dir), f"{run}/readings", f"{run}/checkpoint"))
    return read_batch_table(spark, f"{run}/readings")


STREAM_SOURCE_CUSTOM_SQL = 'SELECT seq, id, "timestamp", temperature FROM sensor_readings'


def stream_source_custom_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the readings table through the seq-range source, in two runs on one checkpoint.

    The first run stops at the middle of the seq range; the second restarts
    from the checkpoint and reads only the rest.  Every seq arrives once.
    """
    path = f"{data_dir.rstrip('/')}/sensor_readings.parquet"
    run = new_run_folder(spark, "stream_source_custom")
    bounds = spark.read.parquet(path).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.parquet(path).select(*READINGS_COLUMNS)
    lo, end = int(bounds["lo"]), int(bounds["hi"]) + 1
    for stop in ((lo + end) // 2, end):
        stream = seq_range_stream(spark, path, start=lo, end=stop)
        run_available(append_to_files(stream, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")
