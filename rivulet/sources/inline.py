"""Inline input: given records or scalars as a DataFrame, for small lookup inputs and tests.

Rows are sent from the driver, so this suits small, fixed inputs only;
data that grows belongs in tables or streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def inline_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with an explicit ``schema`` (nothing inferred)."""
    return spark.createDataFrame(list(rows), schema)


def inline_values(spark: SparkSession, values: Iterable, column: str = "value", dtype: str = "int") -> DataFrame:
    """One column of scalar ``values``."""
    return spark.createDataFrame([(v,) for v in values], f"{column} {dtype}")
