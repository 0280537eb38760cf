"""Shared steps: words of UTF-8 text, staged tables, labelled samples and a small logistic fit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from rivulet.streaming.run import new_run_folder

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_text(text: bytes | None) -> bytes:
    """Lower-cased text in which every character but digits, letters and non-ASCII ones is a space."""
    return (text or b"").translate(_WORD_BYTES)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII digits and letters and of all non-ASCII characters, A-Z lower-cased."""
    return plain_text(text).split()


def text_column(fn: Callable[[list[bytes | None]], Sequence], returns: str, column: Column | str) -> Column:
    """``fn`` applied to batches of UTF-8 texts.

    It gives one value of type ``returns`` per text, tuples for structs.
    """
    kind: DataType = _parse_datatype_string(returns)
    arrow_kind = to_arrow_type(kind)

    def batch(texts: pa.Array) -> pa.Array:
        binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
        return pa.array(fn(texts.cast(binary).to_pylist()), type=arrow_kind)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(batch, kind)(column)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so that later steps don't redo its work."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, group: Sequence[str], order: Sequence[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group in ``order``, with ``rank`` (bigint, from 1).

    The rows are sorted in ranges and each range ranked by itself, so that a large group doesn't fill one task.
    """
    dealt = df.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id())
    dealt = staged(dealt, "ranges")
    sizes = dealt.groupBy(*group, "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group, "range").orderBy(*order))
    rows = dealt.join(before.where(F.col("before") < most), [*group, "range"])
    rows = rows.withColumn("rank", F.col("before") + within).where(F.col("rank") <= most)
    return rows.drop("range", "before")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents, chosen by a hash of the id.

    The labels are cut to ``most`` rows before the join, so they can be broadcast and the texts stay in place.
    Rows without an id or a label teach nothing and are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, the intercept last, by Newton steps with a ridge penalty on the others."""
    counts = np.ones(len(y)) if counts is None else counts
    x = np.column_stack([x, np.ones(len(y))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(counts * (np.logaddexp(0, z) - y * z)) + 0.5 * np.sum(penalty * w * w))

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (counts * (p - y)) + penalty * w
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        size, now = 1.0, loss(w)
        while size > 1e-6 and loss(w - size * step) > now:
            size /= 2
        w = w - size * step
        if np.max(np.abs(size * step)) < 1e-8:
            break
    return w
