"""Running streaming queries and placing their checkpoints and outputs.

Checkpoints and job outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would not survive
the loss of an executor or the driver's host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex}"


def run_available(*writers: DataStreamWriter) -> None:
    """Start each writer with ``availableNow``: process what the source holds now, then stop.

    The queries run concurrently; any query error is raised once all have ended.
    """
    queries = [w.trigger(availableNow=True).start() for w in writers]
    wait(*queries)


def wait(*queries: StreamingQuery) -> None:
    """Wait for queries to end (stopping the rest if one fails) and raise the first error."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def drain(*queries: StreamingQuery) -> None:
    """Process everything now available to each running query, then stop it."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
