"""Shared steps of the jobs: reading tables and turning reading lines into readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.readings import epoch_seconds, parse_reading
from rivulet.sources.files import table_stream

READINGS_COLUMNS = ["seq", "id", "timestamp", "temperature"]
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, file_modified timestamp"
READINGS_SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"
TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, arrived_at timestamp"
MESSAGES_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
#: Landing order of reading files: when the file landed, then its name, then the line.
LANDING_ORDER = ["file_modified", "file_name", "line_no"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch over all cores when it arrives in fewer partitions than that.

    Parsing and tokenizing cost CPU per row; a table stored as a few large
    row groups would otherwise be parsed by a few tasks.  Inputs that already
    have enough partitions (any large table) are left as they are, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Bytes of files per micro-batch when a landed table is read as a stream.  It bounds a
#: batch, and so the rows of one hot key that a stateful step holds in memory at once.
#: Each micro-batch also starts a task for every shuffle partition and reads the state of
#: every bucket of keys, so many small ones take far longer than a few large ones.  A larger
#: file is a batch of its own, so large tables should land in files of at most this size.
BYTES_PER_BATCH = 128 << 20
#: The same where no step holds the rows of a key: such a batch may spill to disk.
BYTES_PER_PLAIN_BATCH = 512 << 20


def table_as_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """The same table, one file or a folder of part files, read through a file stream."""
    # A file stream takes a single file only where its path is a pattern.
    path = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    return table_stream(spark, path, schema, max_bytes_per_trigger=batch_bytes or BYTES_PER_BATCH)


def parse_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """``keep`` columns plus ``id, timestamp, temperature, valid`` for every line."""
    # A generator, so that later filters read its columns instead of parsing again.
    return lines.select(*keep, F.inline(F.array(parse_reading(F.col(line_col)))))


def readings_from_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Readings of the lines that parse (the others are left to :func:`quarantined_lines`)."""
    return parse_lines(lines, keep, line_col).filter("valid").drop("valid")


def quarantined_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """The lines that do not parse, unchanged, with their ``keep`` columns."""
    return parse_lines(lines, [*keep, line_col], line_col).filter("NOT valid").select(*keep, line_col)


def events_as_readings(events: DataFrame) -> DataFrame:
    """The shared events table seen as readings: ``seq, id, timestamp, temperature``."""
    return events.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        epoch_seconds(F.col("ts")).alias("timestamp"),
        F.col("value").cast("double").alias("temperature"),
    )
