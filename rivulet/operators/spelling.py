"""Spellings of sensor ids: which sensor an id stands for, however it was typed."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode white space, then characters without width.
_BLANKS = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000" "\u200b-\u200d\u2060\ufeff"
_SENSOR = re.compile(f"[{_BLANKS}]*sensor[_-]([0-9]+)[{_BLANKS}]*", re.ASCII | re.IGNORECASE)


def sensor_of(spelling: str | None) -> str | None:
    """The sensor that an id stands for, like ``sensor_7`` for `` SENSÖR-007``; ``None`` if it names none.

    Accents, the case of A to Z, blanks at either end and leading zeros make no difference, nor does ``-`` for ``_``.
    """
    letters = (c for c in unicodedata.normalize("NFD", spelling or "") if unicodedata.category(c) != "Mn")
    found = _SENSOR.fullmatch("".join(letters))
    return found and f"sensor_{found[1].lstrip('0') or '0'}"


def id_spellings(readings: DataFrame) -> DataFrame:
    """``id, sensor, readings``: every id as it is spelt, the sensor it stands for, and its number of rows."""

    @F.pandas_udf("string")
    def sensors(ids: pd.Series) -> pd.Series:
        return ids.map(sensor_of)

    counted = readings.groupBy("id").agg(F.count("*").alias("readings"))
    return counted.select("id", sensors("id").alias("sensor"), "readings")
