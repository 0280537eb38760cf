"""Text sinks: labelled lines to a text folder, batch or streaming, and a console preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.text import labelled


def labelled_text(df: DataFrame, text_col: str, label: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and ``text``: the label, ``'> '`` and the text (the text alone without a label)."""
    return df.select(*keep, labelled(text_col, label).alias("text"))


def write_text(df: DataFrame, path: str, text_col: str = "text", mode: str = "errorifexists") -> None:
    """Write one line per row, each ended by ``\\n`` (other characters are kept as they are)."""
    df.select(text_col).write.mode(mode).option("lineSep", "\n").text(path)


def text_stream_writer(df: DataFrame, path: str, checkpoint: str, text_col: str = "text") -> DataStreamWriter:
    """A file-sink writer of one line per row; the sink's log makes it exactly once."""
    return (
        df.select(text_col)
        .writeStream.format("text")
        .option("lineSep", "\n")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def console_preview(df: DataFrame, num_rows: int = 20) -> DataStreamWriter | None:
    """Print the first rows: ``show`` for a batch, a console sink writer for a stream."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", str(num_rows)).option("truncate", "false")
    df.show(num_rows, truncate=False)
    return None
