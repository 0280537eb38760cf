"""Flat map with a user's function: zero or more rows for every row."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_map(df: DataFrame, function: Callable[..., Iterable[tuple]], returns: str, *columns: str, outer: bool = False) -> DataFrame:
    """Every row of ``df`` beside each row that ``function`` makes from its ``columns``.

    ``function`` is plain Python, a generator or anything else that gives tuples of the fields in ``returns`` (like
    ``"pos int, word string"``).  Rows for which it gives none are dropped or, with ``outer``, kept with nulls.
    Where Spark's own functions can do the work, ``explode`` is much faster.
    """

    # A left join with a Python function loses the rows that it gives nothing for, so it has to give nulls itself.
    nothing = [(None,) * len(T.StructType.fromDDL(returns))] if outer else []

    class Each:
        def eval(self, *values):
            row = None
            for row in function(*values):
                yield row
            if row is None:
                yield from nothing

    return df.lateralJoin(F.udtf(Each, returnType=returns)(*(F.col(c).outer() for c in columns)))
