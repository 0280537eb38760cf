"""Message-broker input: Kafka options, a Kafka reader and record preparation.

Jobs take a DataFrame in Kafka's source schema (``key, value, topic,
partition, offset, timestamp, timestampType``), so the same code runs on a
live ``format("kafka")`` stream or on a landed dump of records read as a
file stream.  The Kafka connector ships separately from Spark
(``org.apache.spark:spark-sql-kafka-0-10_2.13``); without it only the option
building here is usable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.messages import decode_lenient, decode_strict, strip_final_newline

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Offsets live in the query checkpoint, so consumer auto-commit settings
    are not used; deserializers are not allowed (values arrive as bytes).
    ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """Records from Kafka (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load()


def topic_records(records: DataFrame, topic: str | Sequence[str] = "sensor", dedupe: bool = True) -> DataFrame:
    """Records of one topic, or of several; with ``dedupe``, one per ``(topic, partition, offset)``.

    A broker never repeats an offset, but overlapping dumps of it do.  On a
    stream the de-duplication keeps every seen offset in state, so turn it
    off for a live broker.
    """
    out = records.filter(F.col("topic").isin([topic] if isinstance(topic, str) else list(topic)))
    if dedupe:
        out = out.dropDuplicates(["topic", "partition", "offset"])
    return out


def record_lines(records: DataFrame) -> DataFrame:
    """``partition, offset, line``: each body decoded as UTF-8, invalid bytes as U+FFFD."""
    return records.select("partition", "offset", decode_lenient(F.col("value")).alias("line"))


def record_bodies(records: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """``keep`` and ``partition, offset, body, raw``: the body for parsing (null if null or invalid UTF-8)."""
    return records.select(
        *keep,
        "partition",
        "offset",
        strip_final_newline(decode_strict(F.col("value"))).alias("body"),
        F.col("value").alias("raw"),
    )
