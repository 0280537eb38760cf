"""A user-defined, partitioned, replayable source that serves a table by ranges of ``seq``.

Offsets are ``{"seq": n}``: a micro-batch covers ``[start, end)``.  The
driver only plans ranges (the end is the table's ``seq`` upper bound, read
from Parquet footers or given as an option); each range is cut into
``numPartitions`` slices that executor tasks read with a pushed-down range
filter, so row groups outside the slice are skipped.  Because offsets are
checkpointed by the query, a restart resumes after the last committed range,
and when the table grows (a larger ``end``), only the new range is read.

Register once per session with :func:`register_seq_range_source`, then::

    spark.readStream.format("seq_range").option("path", p).load()
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

READING_WITH_SEQ = "seq bigint, id string, timestamp bigint, temperature double"


class SeqSlice(InputPartition):
    """A half-open range ``[lo, hi)`` of the order column."""

    def __init__(self, lo: int, hi: int) -> None:
        self.lo = lo
        self.hi = hi


def _bounds(path: str, column: str) -> tuple[int, int]:
    """The smallest value of ``column`` and one past the largest, from Parquet row-group statistics."""
    import pyarrow.dataset as ds

    found = []
    for frag in ds.dataset(path, format="parquet").get_fragments():
        for rg in frag.row_groups:
            stats = rg.statistics.get(column) if rg.statistics else None
            if stats is None or stats.get("max") is None:
                raise ValueError(f"no statistics for {column!r} in {frag.path}; pass the 'start' and 'end' options")
            found += [stats["min"], stats["max"]]
    return (int(min(found)), int(max(found)) + 1) if found else (0, 0)


def _slices(lo: int, hi: int, parts: int) -> list[SeqSlice]:
    if hi <= lo:
        return []
    step = max(1, -(-(hi - lo) // parts))
    return [SeqSlice(a, min(a + step, hi)) for a in range(lo, hi, step)]


def _read_slice(path: str, column: str, names: list[str], part: SeqSlice) -> Iterator:
    import pyarrow.dataset as ds

    data = ds.dataset(path, format="parquet")
    flt = (ds.field(column) >= part.lo) & (ds.field(column) < part.hi)
    yield from data.to_batches(columns=names, filter=flt)


class _Options:
    def __init__(self, options: dict, schema) -> None:
        self.path = options["path"]
        self.column = options.get("seqColumn", "seq")
        self.start = int(options["start"]) if "start" in options else _bounds(self.path, self.column)[0]
        self.end = int(options["end"]) if "end" in options else None
        self.parts = int(options.get("numPartitions", "8"))
        self.names = [f.name for f in schema.fields]

    def upper(self) -> int:
        return self.end if self.end is not None else _bounds(self.path, self.column)[1]


class SeqRangeStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema) -> None:
        self.o = _Options(options, schema)

    def initialOffset(self) -> dict:
        return {"seq": self.o.start}

    def latestOffset(self) -> dict:
        return {"seq": max(self.o.start, self.o.upper())}

    def partitions(self, start: dict, end: dict) -> list[SeqSlice]:
        return _slices(int(start["seq"]), int(end["seq"]), self.o.parts)

    def read(self, partition: SeqSlice) -> Iterator:
        return _read_slice(self.o.path, self.o.column, self.o.names, partition)

    def commit(self, end: dict) -> None:
        return None

    def stop(self) -> None:
        return None


class SeqRangeBatchReader(DataSourceReader):
    def __init__(self, options: dict, schema) -> None:
        self.o = _Options(options, schema)

    def partitions(self) -> list[SeqSlice]:
        # Spark reads a partition of its own making where there is none, so an empty range is one empty slice.
        return _slices(self.o.start, self.o.upper(), self.o.parts) or [SeqSlice(0, 0)]

    def read(self, partition: SeqSlice) -> Iterator:
        return _read_slice(self.o.path, self.o.column, self.o.names, partition)


class SeqRangeSource(DataSource):
    """Serves a Parquet table in ``seq`` ranges, as a stream or a batch."""

    @classmethod
    def name(cls) -> str:
        return "seq_range"

    def schema(self) -> str:
        return self.options.get("schema", READING_WITH_SEQ)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SeqRangeStreamReader(self.options, schema)

    def reader(self, schema) -> DataSourceReader:
        return SeqRangeBatchReader(self.options, schema)


def register_seq_range_source(spark: SparkSession) -> None:
    spark.dataSource.register(SeqRangeSource)


def seq_range_stream(
    spark: SparkSession, path: str, end: int | None = None, start: int | None = None, num_partitions: int = 8
):
    """A stream of ``path``'s rows in ``seq`` ranges (see module docstring)."""
    register_seq_range_source(spark)
    reader = (
        spark.readStream.format("seq_range")
        .option("path", path)
        .option("numPartitions", str(num_partitions))
    )
    for name, bound in (("start", start), ("end", end)):
        if bound is not None:
            reader = reader.option(name, str(bound))
    return reader.load()
