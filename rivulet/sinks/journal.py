"""A user-defined stream sink that publishes each micro-batch exactly once.

Tasks write Parquet files below ``<path>/data``.  A micro-batch is published by a
list of its files, ``<path>/commits/<batch>.txt``, written once all tasks are done.
Readers take only listed files, so what a failed task left behind is never
seen.  If a micro-batch is retried after it was published, its first list stands.

    register_journal_sink(spark)
    rows.writeStream.format("journal").option("path", p).option("checkpointLocation", c).start()
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote, or ``None`` if it had no rows."""

    name: str | None


class JournalWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """In a task: all its rows in one new file."""
        files, root = self._open()
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if writer is None and batch.num_rows:
                writer = pq.ParquetWriter(f"{root}/data/{name}", batch.schema, filesystem=files)
            if writer is not None:
                writer.write_batch(batch)
        if writer is None:
            return Written(None)
        writer.close()
        return Written(name)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        """Publish the files, unless this micro-batch was published before."""
        files, root = self._open()
        published = f"{root}/commits/{batchId:020d}.txt"
        if files.get_file_info(published).type != fs.FileType.NotFound:
            self.abort(messages, batchId)
            return
        # Moved into place when complete, so that readers never meet half a list; they skip names with a dot in front.
        draft = f"{root}/commits/.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write("".join(f"{m.name}\n" for m in messages if m and m.name).encode())
        files.move(draft, published)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Remove the files that this try wrote."""
        files, root = self._open()
        for m in messages:
            if m and m.name:
                files.delete_file(f"{root}/data/{m.name}")


class JournalSink(DataSource):
    """Stream output to a journal; see the module's description."""

    @classmethod
    def name(cls) -> str:
        return "journal"

    def streamWriter(self, schema, overwrite: bool) -> JournalWriter:
        if overwrite:
            raise ValueError("a journal only grows: write in append mode")
        files, root = fs.FileSystem.from_uri(self.options["path"].rstrip("/"))
        for folder in ("data", "commits"):
            files.create_dir(f"{root}/{folder}", recursive=True)
        return JournalWriter(self.options["path"])


def register_journal_sink(spark: SparkSession) -> None:
    spark.dataSource.register(JournalSink)


def journal_writer(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """A writer that publishes a stream's rows to the journal at ``path``."""
    register_journal_sink(rows.sparkSession)
    return rows.writeStream.format("journal").option("path", path).option("checkpointLocation", checkpoint)


def read_journal(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All published rows of a journal, which has the columns ``schema``."""
    listed = spark.read.text(f"{path.rstrip('/')}/commits").select(F.col("value").alias("file of row"))
    rows = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/data")
    named = rows.select("*", F.col("_metadata.file_name").alias("file of row"))
    return named.join(listed, "file of row", "left_semi").drop("file of row")
