"""File sources: text folders, landed tables and file streams.

``read_text_folder`` gives each line its file and 1-based line number at the
scan, without ever putting a whole file in one row or one task: every file
split numbers its own lines, a per-split table (one row per split, about
800,000 rows for 100 TB in 128 MB splits) turns split sizes into line
offsets, and the offsets are joined back.  The split table is cached and
counted first; it is broadcast only below ``MAX_BROADCAST_SPLITS`` rows,
otherwise joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _relative_name(path_col, folder: str):
    """Path below ``folder``, starting with ``/`` (``/a/b.txt`` for ``folder/a/b.txt``)."""
    # _metadata.file_path is a URI (file:/..., s3a://bucket/...): decode it and keep what follows the folder.
    # A plus sign stands for itself there, not for a space.
    path = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    base = folder.split(":", 1)[-1].strip("/")
    return F.substring(path, F.locate(base, path) + len(base), F.length(path))


#: Largest per-split offset table sent to every task (rows of four small columns, about 60 MB).
MAX_BROADCAST_SPLITS = 1_000_000


def read_text_folder(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """``file_name, line_no, line`` for every line of every file under ``folder``.

    Lines are cut at ``line_sep`` only, so carriage returns and other
    separators stay inside lines.  ``file_name`` is the path relative to
    ``folder``, with a leading ``/``.
    """
    raw = (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("rid"),
            F.col("value").alias("line"),
        )
    )
    # Rows of one split are contiguous inside one scan partition, so their
    # ids are consecutive: the line's index in its split is rid - min(rid).
    splits = raw.groupBy("path", "block").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.col("path").alias("s_path"),
        F.col("block").alias("s_block"),
        "first_rid",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
    ).persist()
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    joined = raw.join(offsets, (F.col("path") == F.col("s_path")) & (F.col("block") == F.col("s_block")))
    return joined.select(
        _relative_name(F.col("path"), folder).alias("file_name"),
        (F.col("lines_before") + F.col("rid") - F.col("first_rid") + F.lit(1)).alias("line_no"),
        "line",
    )


def read_text_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Just the ``line`` column of every file in ``folder`` (no numbering)."""
    return (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(F.col("value").alias("line"))
    )


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files landing in ``folder``.

    Files are taken oldest first; ``max_bytes_per_trigger`` or
    ``max_files_per_trigger``, of which Spark takes only one, bounds each
    micro-batch and so the state work per key per batch.  A file is never split
    between batches.  Files already read are recorded in the query's checkpoint
    and skipped after a restart.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(folder)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of lines of text files landing in ``folder``, with their file's path."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
