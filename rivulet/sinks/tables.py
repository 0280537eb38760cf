"""Table sinks for streams: several outputs per micro-batch, and upserted state tables.

Each micro-batch writes into its own ``batch=<id>`` folder with overwrite, so
a replayed batch (after a failure or restart) replaces its own output instead
of duplicating it: every row lands once per table.  Readers list the folders
through partition discovery.

An upserted table is a log of changed rows per batch; the current table is,
for each key, the row of the latest batch.  Writes stay proportional to the
changes of a batch, never to the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

Route = Callable[[DataFrame], DataFrame]


def write_batch_outputs(
    batch: DataFrame, batch_id: int, outputs: Mapping[str, tuple[str, Route]], prepare: Route | None = None
) -> None:
    """Write ``route(prepare(batch))`` to ``<path>/batch=<batch_id>`` for every ``name: (path, route)``.

    The prepared batch is computed once and kept in memory (spilling to disk)
    while the outputs are written; if an executor is lost, Spark recomputes
    the lost blocks from the micro-batch, which the source can replay.
    """
    prepared = (prepare(batch) if prepare else batch).persist()
    try:
        for path, route in outputs.values():
            route(prepared).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    finally:
        prepared.unpersist()


def batch_outputs_writer(
    outputs: Mapping[str, tuple[str, Route]], prepare: Route | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for :func:`write_batch_outputs`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_outputs(batch, batch_id, outputs, prepare)

    return write


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`write_batch_outputs` to ``path`` (without the batch column)."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "batch"]
    return df.select(*cols)


def append_to_files(df: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """A Parquet file-sink writer (append mode, exactly once through the sink's log)."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's changed rows to an upsert log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def read_upserted(
    spark: SparkSession, path: str, key: str | Sequence[str], snapshot: str | None = None
) -> DataFrame:
    """The current table of an upsert log: per key, the row of the latest batch.

    With a ``snapshot`` written by :func:`compact_upserts`, only the batches after it are read from the log.
    """
    keys = [key] if isinstance(key, str) else list(key)
    log = spark.read.parquet(path)
    if snapshot:
        old = spark.read.parquet(snapshot)
        last = old.agg(F.max("batch")).first()[0]
        log = old.unionByName(log if last is None else log.where(F.col("batch") > last))
    values = [c for c in log.columns if c not in (*keys, "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_upserts(spark: SparkSession, path: str, key: str | Sequence[str], out_path: str) -> int:
    """Write the current table of an upsert log to ``out_path`` as one snapshot; return its batch id.

    Given to :func:`read_upserted`, the snapshot stands for the log's batches
    up to that id, so reads stay proportional to the table and its recent changes.
    ``path`` itself is left untouched.
    """
    log = spark.read.parquet(path)
    last = log.agg(F.max("batch")).first()[0]
    current = read_upserted(spark, path, key).withColumn("batch", F.lit(last))
    current.write.mode("errorifexists").parquet(out_path)
    return int(last)
