"""Batch jobs over typed sensor readings (and the shared events table seen as readings).

Each ``*_query(spark, data_dir)`` reads its tables from ``data_dir`` and
returns the job's result.  The ``*_SQL`` constants state the same results in
plain SQL over tables registered under their names; the tests run them on
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.readings import render_reading
from rivulet.operators.fold import keep_last_timestamp_and_max, rolling_fold
from rivulet.operators.keyed import (
    latest_max,
    latest_reduce,
    rolling_count,
    rolling_max,
    rolling_reduce,
    tag_counts,
)
from rivulet.operators.levels import above_own_level
from rivulet.operators.lifecycle import TaskIndexer, map_with_lifecycle
from rivulet.operators.routing import map_sides, tag_by_threshold
from rivulet.operators.spelling import id_spellings
from rivulet.plans.common import READINGS_COLUMNS, READINGS_SCHEMA, events_as_readings, table
from rivulet.sinks.broker import broker_records
from rivulet.streaming.run import new_run_folder


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_readings")


# -- projections and rendering -------------------------------------------------

MAP_PROJECT_SQL = "SELECT seq, id, temperature FROM sensor_readings"


def map_project_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as the pair of its sensor id and temperature (keyed by seq)."""
    return readings(spark, data_dir).select("seq", "id", "temperature")


def render_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as one text line in the record format, for export."""
    return readings(spark, data_dir).select("seq", render_reading().alias("text"))


def kafka_sink_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading rendered as text, as the UTF-8 value of a message to topic ``sinktest``."""
    recs = broker_records(readings(spark, data_dir), render_reading(), "sinktest", keep=("seq",))
    return recs.select("seq", "topic", "value")


# -- routing -------------------------------------------------------------------

_TAG = "CASE WHEN temperature < 30 THEN 'low' WHEN temperature IS NOT NULL THEN 'high' END"

SPLIT_BY_THRESHOLD_SQL = f'SELECT seq, id, "timestamp", temperature, {_TAG} AS tag FROM sensor_readings'


def split_by_threshold(readings_df: DataFrame, out_folder: str, threshold: float = 30.0) -> None:
    """Scan once; write the main output partitioned by tag, so ``tag=low`` and ``tag=high`` are the side outputs."""
    tagged = tag_by_threshold(readings_df, threshold)
    tagged.write.mode("errorifexists").partitionBy("tag").parquet(out_folder)


def split_by_threshold_query(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Tag readings low/high at ``threshold``, write main and side outputs, and return the main output."""
    out = new_run_folder(spark, "split_by_threshold")
    split_by_threshold(readings(spark, data_dir), out, threshold)
    main = spark.read.schema(f"{READINGS_SCHEMA}, tag string").parquet(out)
    return main.select(*READINGS_COLUMNS, "tag")


TAG_COUNTS_SQL = f"""
SELECT id, tag, count(*)::BIGINT AS cnt
FROM (SELECT id, {_TAG} AS tag FROM sensor_readings)
GROUP BY id, tag
"""


def tag_counts_query(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Readings per sensor routed low, high, or nowhere (missing temperature)."""
    return tag_counts(tag_by_threshold(readings(spark, data_dir), threshold))


UNION_STREAMS_SQL = """
SELECT seq, id, "timestamp", temperature FROM sensor_readings WHERE temperature < 30
UNION ALL
SELECT seq, id, "timestamp", temperature FROM sensor_readings WHERE temperature >= 30 OR isnan(temperature)
"""


def _routed(readings_df: DataFrame) -> DataFrame:
    """The readings that go to either side, with their tag; the scan can skip those without a temperature."""
    return tag_by_threshold(readings_df.where("temperature IS NOT NULL"))


def union_streams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into low and high inputs and merge them back, duplicates kept."""
    same = {c: F.col(c) for c in READINGS_COLUMNS}
    return map_sides(_routed(readings(spark, data_dir)), {"low": same, "high": same})


CONNECT_COMAP_SQL = """
SELECT seq, id, temperature, 'high temp warning' AS status FROM sensor_readings
WHERE temperature >= 30 OR isnan(temperature)
UNION ALL
SELECT seq, id, NULL::DOUBLE AS temperature, 'normal' AS status FROM sensor_readings WHERE temperature < 30
"""


def connect_comap(readings_df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    both = {c: F.col(c) for c in (*keep, "id")}
    warning = {"temperature": F.col("temperature"), "status": F.lit("high temp warning")}
    return map_sides(_routed(readings_df), {"high": both | warning, "low": both | {"status": F.lit("normal")}})


def connect_comap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as warnings, low ones as 'normal', merged into one output."""
    return connect_comap(readings(spark, data_dir))


_EVENTS_READINGS = """(
  SELECT event_id AS seq, 'sensor_' || CAST(user_id AS VARCHAR) AS id,
         CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS "timestamp", value AS temperature
  FROM events)"""

EVENTS_CONNECT_COMAP_SQL = CONNECT_COMAP_SQL.replace("sensor_readings", _EVENTS_READINGS)


def events_connect_comap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The co-map of warnings and normals over the shared events table."""
    return connect_comap(events_as_readings(table(spark, data_dir, "events")))


# -- rolling and latest aggregates -----------------------------------------------

_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

ROLLING_COUNT_SQL = f"SELECT seq, id, CAST(count(*) OVER ({_RUN}) AS BIGINT) AS cnt FROM sensor_readings"

ROLLING_MAX_SQL = f"""
SELECT seq, id, first_value("timestamp") OVER ({_RUN}) AS "timestamp",
       max(temperature) OVER ({_RUN}) AS temperature
FROM sensor_readings
"""

ROLLING_REDUCE_SQL = f"""
SELECT seq, id, "timestamp", max(temperature) OVER ({_RUN}) AS temperature FROM sensor_readings
"""

EVENTS_ROLLING_MAX_SQL = ROLLING_MAX_SQL.replace("sensor_readings", _EVENTS_READINGS)

LATEST_MAX_SQL = """
SELECT id, "timestamp", temperature FROM (
  SELECT id, "timestamp", max(temperature) OVER (PARTITION BY id) AS temperature,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM sensor_readings)
WHERE rn = 1
"""

LATEST_REDUCE_SQL = LATEST_MAX_SQL.replace("ORDER BY seq", "ORDER BY seq DESC")


def rolling_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading, how many readings its sensor has had so far."""
    return rolling_count(readings(spark, data_dir))


def rolling_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading, its sensor's highest temperature so far with the first timestamp."""
    return rolling_max(readings(spark, data_dir))


def rolling_reduce_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading, its own timestamp and its sensor's highest temperature so far."""
    return rolling_reduce(readings(spark, data_dir))


def rolling_reduce_custom_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling fold run through the user-function path, with the sensor demos' combine.

    That combine is associative, so hot sensors are folded in parallel ranges.
    """
    return rolling_fold(readings(spark, data_dir), keep_last_timestamp_and_max, associative=True)


def events_rolling_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling maximum per user over the shared events table seen as readings."""
    return rolling_max(events_as_readings(table(spark, data_dir, "events")))


def latest_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: highest temperature and the first timestamp."""
    return latest_max(readings(spark, data_dir))


def latest_reduce_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: highest temperature and the last-arrived timestamp."""
    return latest_reduce(readings(spark, data_dir))


# -- user functions with lifecycle ------------------------------------------------


def rich_map_partition_query(spark: SparkSession, data_dir: str, num_tasks: int = 4) -> DataFrame:
    """Each reading's id and the index of the task (of ``num_tasks``) that mapped it."""
    return map_with_lifecycle(
        readings(spark, data_dir).select("seq", "id"),
        lambda: TaskIndexer(["seq", "id"]),
        "seq bigint, id string, task int",
        num_tasks=num_tasks,
    )


def sensor_id_spellings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a sensor id with the sensor it stands for and its number of readings."""
    return id_spellings(table(spark, data_dir, "sensor_readings"))


def sensor_level_warnings_query(spark: SparkSession, data_dir: str, level: float = 0.99) -> DataFrame:
    """Readings above the 99th percentile of their own sensor, whatever its usual temperature."""
    return above_own_level(readings(spark, data_dir), level).select("seq", "id", "temperature")
