"""Maps with per-task setup and teardown.

A handler is created in each task; ``open(task_index)`` runs before the
task's first row, ``map(batch)`` on every Arrow batch and ``close()`` after
the last row, also when the task fails.  Spark may run a task more than once
(retries, speculation, every micro-batch of a stream), so the hooks must be
safe to repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


class TaskHandler:
    """Base handler: override ``open``, ``map`` and ``close``."""

    task_index: int = -1

    def open(self, task_index: int) -> None:
        self.task_index = task_index

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:  # identity by default
        return batch

    def close(self) -> None:
        return None


class TaskIndexer(TaskHandler):
    """Emit ``keep`` columns plus ``task``: the index of the task that mapped the row."""

    def __init__(self, keep: Sequence[str]) -> None:
        self.keep = list(keep)

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = batch[self.keep].copy()
        out["task"] = self.task_index
        return out


def map_with_lifecycle(
    df: DataFrame,
    handler_factory: Callable[[], TaskHandler],
    schema: str,
    num_tasks: int | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a handler over every partition with setup and teardown once per task.

    ``num_tasks`` spreads rows over that many tasks first (hash of
    ``partition_by`` when given, else round robin); the task index is the
    partition index, 0 to ``num_tasks - 1``.
    """
    if num_tasks is not None:
        if num_tasks < 1:
            raise ValueError("num_tasks must be at least 1")
        df = df.repartition(num_tasks, *partition_by) if partition_by else df.repartition(num_tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        handler = handler_factory()
        handler.open(TaskContext.get().partitionId())
        try:
            for batch in batches:
                yield handler.map(batch)
        finally:
            handler.close()

    return df.mapInPandas(run, schema)
