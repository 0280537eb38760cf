"""Rolling fold on a stream with a user's own function, its result kept per key in the checkpoint."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.streaming.buckets import bucket_of

Record = dict[str, Any]
#: Makes the next result from the result so far, ``None`` at first, and a new row.
Fold = Callable[[Record | None, Record], Record]
#: Rows folded and handed back at once; as Python objects they take far more memory than as columns.
_ROWS_OUT = 1 << 15


def folding(combine: Callable[[Record, Record], Record]) -> Fold:
    """A fold that starts with a key's first row itself, as :func:`rivulet.operators.fold.rolling_fold` does."""
    return lambda result, new: new if result is None else combine(result, new)


def _is_float(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.FloatType, T.DoubleType))


def _to_python(field: T.StructField) -> list[Column]:
    """A column and whether it is null: pandas would turn null numbers into NaN, and large integers into doubles."""
    column = F.col(field.name)
    value = F.coalesce(column, F.lit(0).cast(field.dataType)) if isinstance(field.dataType, T.NumericType) else column
    return [value.alias(field.name), F.isnull(column).alias(f"{field.name} is null")]


def _fold_rows(fold: Fold, order: list[str], fields: list[str], out: list[T.StructField]):
    floats = {f.name for f in out if _is_float(f)}

    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        results: dict[str | None, Record] = pickle.loads(state.get[0]) if state.exists else {}
        for start in range(0, len(rows), _ROWS_OUT):
            part = rows.iloc[start : start + _ROWS_OUT]
            keys = [None if n else k for k, n in zip(part["key of row"].tolist(), part["key is null"].tolist())]
            values = [[None if n else v for v, n in zip(part[c].tolist(), part[f"{c} is null"].tolist())] for c in fields]
            found = []
            for k, row in zip(keys, zip(*values)):
                new = dict(zip(fields, row))
                results[k] = result = fold(results.get(k), new)
                found.append(new | result)
            columns: dict[str, pd.Series] = {}
            for f in out:
                column = [r[f.name] for r in found]
                columns[f.name] = pd.Series(column, dtype=object)
                if f.name in floats:
                    columns[f"{f.name} is nan"] = pd.Series([v is not None and v != v for v in column])
            yield pd.DataFrame(columns)
        state.update((pickle.dumps(results),))

    return run


def stream_rolling_fold(
    rows: DataFrame, fold: Fold, result: str, key: str = "id", order_by: str | Sequence[str] = "seq"
) -> DataFrame:
    """Every row of a stream with its key's result so far: the columns of ``rows``, and the fields of ``result``.

    ``fold(result, new)`` is plain Python.  It gets the key's last result (``None`` at its first row) and a row, both
    as dicts with ``None`` for nulls, and returns a dict with the fields that ``result`` declares, like
    ``"smoothed double, readings bigint"``.  A field named like a column takes its place.  The dict may hold more
    than those fields, anything that can be pickled: all of it is kept in the checkpoint and given to the next
    call, after a restart too.  Columns and fields are numbers, strings or booleans.

    Rows with a null key form one key.  Order values must rise from one micro-batch to the next.  A key's rows of one
    micro-batch meet in one task, so bound the micro-batches at the source.  Write the result in append mode.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    declared = T.StructType.fromDDL(result)
    out = [f for f in rows.schema if f.name not in declared.names] + declared.fields
    prepared = rows.select(
        bucket_of(key).alias("bucket of key"),
        F.coalesce(key, F.lit("")).alias("key of row"),
        F.isnull(key).alias("key is null"),
        *(c for f in rows.schema for c in _to_python(f)),
    )
    sent = [T.StructField(f.name, f.dataType) for f in out]
    sent = [x for f in sent for x in ([f, T.StructField(f"{f.name} is nan", T.BooleanType())] if _is_float(f) else [f])]
    folded = prepared.groupBy("bucket of key").applyInPandasWithState(
        _fold_rows(fold, order, rows.columns, out), T.StructType(sent), "results binary", "append", GroupStateTimeout.NoTimeout
    )
    nan = F.lit(float("nan"))
    return folded.select(
        *(F.when(F.col(f"`{f.name} is nan`"), nan).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) if _is_float(f) else f.name for f in out)
    )
