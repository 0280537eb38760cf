"""Message-broker output: records in Kafka's sink schema and Kafka writer options.

Spark's Kafka sink is at least once: a retried micro-batch may publish a
record again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.messages import encode_utf8


def broker_records(
    df: DataFrame, value: Column | str, topic: str, key: Column | str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``keep`` columns, ``topic``, ``key`` (binary or null) and ``value`` (UTF-8 bytes)."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.lit(None).cast("binary") if key is None else encode_utf8(key)
    return df.select(*keep, F.lit(topic).alias("topic"), k.alias("key"), encode_utf8(v).alias("value"))


def kafka_sink_options(bootstrap_servers: str, checkpoint: str, topic: str | None = None) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")``; without ``topic`` each row's ``topic`` column is used."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "checkpointLocation": checkpoint}
    if topic:
        opts["topic"] = topic
    return opts


def kafka_writer(records: DataFrame, options: dict[str, str]) -> DataStreamWriter:
    """A writer that publishes ``records`` (starting it needs the Kafka connector on the classpath)."""
    return records.select("topic", "key", "value").writeStream.format("kafka").options(**options)


def write_kafka_stream(records: DataFrame, options: dict[str, str]):
    """Start publishing ``records``."""
    return kafka_writer(records, options).start()
