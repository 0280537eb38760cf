"""Readings that are high for their own key, where keys live at different levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A level is off by at most one in this many ranks: 0.99 stands for 0.9899 to 0.9901.
ACCURACY = 10_000


def above_own_level(
    readings: DataFrame, level: float = 0.99, key: str = "id", value: str = "temperature", accuracy: int = ACCURACY
) -> DataFrame:
    """The rows of ``readings`` whose ``value`` lies above the ``level`` quantile of their key's values, unchanged.

    Null and NaN values neither count nor are returned; infinite ones are values like others.  Rows with a null key
    form one key.  Each task summarises the keys it meets in quantile sketches, and only these are
    shuffled and merged, so a key with most of the rows costs no more than another.  The quantile is a value of the
    key, and its rank is off by at most one ``accuracy``-th of the key's rows.  Of two
    values of a key, the higher one is never left out alone.
    """
    known = readings.where(F.col(value).isNotNull() & ~F.isnan(value))
    levels = known.groupBy(F.col(key).alias("level of")).agg(F.percentile_approx(value, level, accuracy).alias("own level"))
    above = F.col(key).eqNullSafe(F.col("level of")) & (F.col(value) > F.col("own level"))
    return known.join(levels, above).select(*readings.columns)
