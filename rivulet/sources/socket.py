"""Newline-delimited text from a TCP host and port, as an unbounded stream of lines.

Spark's socket source reads on the driver and cannot replay after a
restart; it suits demos and tests, not production input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_source_options(host: str, port: int) -> dict[str, str]:
    if not (0 < int(port) < 65536):
        raise ValueError(f"bad port {port}")
    return {"host": host, "port": str(int(port)), "includeTimestamp": "true"}


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``line string, arrived_at timestamp``: lines as they arrive on the socket."""
    return (
        spark.readStream.format("socket")
        .options(**socket_source_options(host, port))
        .load()
        .select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))
    )
