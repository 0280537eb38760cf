"""Routing and merging: threshold tags with side outputs, checked unions, co-maps.

Side outputs are a ``tag`` column on one DataFrame rather than separate
scans: one read feeds the main output and both tagged subsets, and a writer
that partitions by the tag lets readers prune to one side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.readings import temperature_tag


def tag_by_threshold(
    readings: DataFrame, threshold: float = 30.0, temp_col: str = "temperature", tag_col: str = "tag"
) -> DataFrame:
    """Add ``tag``: ``'low'`` below ``threshold``, ``'high'`` at or above it or NaN, null if missing."""
    return readings.withColumn(tag_col, temperature_tag(F.col(temp_col), threshold))


def side_output(tagged: DataFrame, tag: str, tag_col: str = "tag") -> DataFrame:
    """The rows of one side output (``'low'`` or ``'high'``)."""
    return tagged.filter(F.col(tag_col) == F.lit(tag))


def low_and_high(
    readings: DataFrame, threshold: float = 30.0, temp_col: str = "temperature"
) -> tuple[DataFrame, DataFrame]:
    """Both side outputs, filtered by the temperature itself, so that a scan can skip files and row groups.

    The high side only lets it skip nulls: statistics of files may leave out NaN, which counts as high.
    """
    t = F.col(temp_col)
    known = readings.filter(t.isNotNull())
    return readings.filter(t < F.lit(threshold)), known.filter(F.isnan(t) | (t >= F.lit(threshold)))


def check_same_schema(*inputs: DataFrame) -> None:
    """Refuse inputs whose column names, order or types differ.

    Spark's union would silently coerce types; a merge of streams must not.
    """
    if not inputs:
        raise ValueError("need at least one input")
    first = [(f.name, f.dataType) for f in inputs[0].schema.fields]
    for i, df in enumerate(inputs[1:], start=1):
        other = [(f.name, f.dataType) for f in df.schema.fields]
        if other != first:
            raise ValueError(f"input {i} has schema {other}, expected {first}")


def union_all(*inputs: DataFrame) -> DataFrame:
    """Merge inputs of one schema, keeping duplicates (all batch or all streaming)."""
    check_same_schema(*inputs)
    kinds = {df.isStreaming for df in inputs}
    if len(kinds) > 1:
        raise ValueError("cannot merge batch and streaming inputs")
    return reduce(lambda a, b: a.unionByName(b), inputs)


def co_map(
    first: DataFrame,
    second: DataFrame,
    first_fn: Callable[[DataFrame], DataFrame],
    second_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map two inputs with one function each and merge the differently shaped results.

    Nothing is paired: the outputs are unioned by name, with columns missing
    on one side filled with nulls.
    """
    return first_fn(first).unionByName(second_fn(second), allowMissingColumns=True)


def map_sides(tagged: DataFrame, sides: Mapping[str, Mapping[str, Column]], tag_col: str = "tag") -> DataFrame:
    """Map each side output of one table with columns of its own and merge the results, reading the table once.

    ``sides`` names each tag's output columns; where a side lacks a column that another has, it is null.
    Rows with other tags are left out.  To merge inputs that come from different tables, use :func:`co_map`.
    """

    def merged(name: str) -> Column:
        own = [F.when(F.col(tag_col) == tag, columns[name]) for tag, columns in sides.items() if name in columns]
        return F.coalesce(*own).alias(name)

    names = dict.fromkeys(name for columns in sides.values() for name in columns)
    return tagged.where(F.col(tag_col).isin(*sides)).select(*map(merged, names))


def warnings_and_normals(
    high: DataFrame,
    low: DataFrame,
    keep: Sequence[str] = ("seq",),
    id_col: str = "id",
    temp_col: str = "temperature",
) -> DataFrame:
    """High readings become ``(id, temperature, 'high temp warning')``, low ones ``(id, 'normal')``.

    Output columns: ``keep``, ``id``, ``temperature`` (null on normal rows) and ``status``.
    """

    def warn(df: DataFrame) -> DataFrame:
        return df.select(*keep, id_col, temp_col, F.lit("high temp warning").alias("status"))

    def normal(df: DataFrame) -> DataFrame:
        return df.select(*keep, id_col, F.lit("normal").alias("status"))

    out = co_map(high, low, warn, normal)
    cols: list[str | Column] = [*keep, id_col, F.col(temp_col).cast("double").alias(temp_col), "status"]
    return out.select(*cols)
