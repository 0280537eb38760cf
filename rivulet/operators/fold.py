"""Rolling fold with a user-supplied combine function.

``f(acc, new) -> reading`` is plain Python over readings given as dicts
(``id``, ``timestamp``, ``temperature``; ``None`` for nulls).  Per key, the
first reading passes unchanged and every later one emits ``acc = f(acc, new)``.

Two plans, both streaming rows through ``mapInPandas`` with the accumulator
carried from one Arrow batch to the next, so no key is ever materialised:

* ``associative=False``: hash-partition by key, sort by ``(key, order)`` and
  fold each key in one pass.  Needed for an arbitrary ``f``; a hot key stays
  in one task, in bounded memory.
* ``associative=True`` (``f(f(a, b), c) == f(a, f(b, c))``): keys with more
  than ``bucket_rows`` rows (found by a per-key count) are cut into ranges
  of the order column and folded locally in parallel; their bucket totals
  are folded per key into exclusive prefixes, and each hot row emits
  ``f(prefix, local)``.  Cold keys are folded whole in the same first pass
  and need nothing more.  Every task's share is bounded by ``bucket_rows``,
  so hot keys split across tasks.  The per-key count runs when this
  function is called; without hot keys the plan is the single pass above,
  otherwise the first pass is checkpointed (``spark.checkpoint.dir``) and
  also runs then, once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.keyed import DEFAULT_BUCKET_ROWS

Reading = dict
Combine = Callable[[Reading, Reading], Reading]


def keep_last_timestamp_and_max(acc: Reading, new: Reading) -> Reading:
    """The reduce of the sensor demos: keep the id, take the new timestamp and the larger temperature.

    A null side is skipped and NaN wins, as in SQL ``max`` over doubles.
    """
    a, b = acc["temperature"], new["temperature"]
    if a is None:
        t = b
    elif b is None:
        t = a
    elif math.isnan(a) or math.isnan(b):
        t = math.nan
    else:
        t = max(a, b)
    return {"id": acc["id"], "timestamp": new["timestamp"], "temperature": t}


# Columns handed to Python.  Arrow turns null longs into float NaN, and
# pandas NaN turns into null on the way back, so nulls and NaN travel as
# explicit flags (tsn, tn, tnan) next to null-free values; that keeps NaN,
# null and exact 64-bit values apart in both directions.
_ROW = "o bigint, kn boolean, kv string, id string, tsn boolean, ts bigint, tn boolean, tnan boolean, t double"
_ROW_NAMES = ["o", "kn", "kv", "id", "tsn", "ts", "tn", "tnan", "t"]
_BUCKETED = _ROW + ", b bigint, hot boolean"
_PREFIX = (
    "kv string, kn boolean, b bigint, has_p boolean, p_id string, p_tsn boolean, p_ts bigint, "
    "p_tn boolean, p_tnan boolean, p_t double"
)


def _to_python(df: DataFrame, key: str, order_by: str) -> DataFrame:
    return df.select(
        F.col(order_by).cast("bigint").alias("o"),
        F.isnull(key).alias("kn"),
        F.coalesce(F.col(key), F.lit("")).alias("kv"),
        F.col("id"),
        F.isnull("timestamp").alias("tsn"),
        F.coalesce(F.col("timestamp"), F.lit(0)).cast("bigint").alias("ts"),
        F.isnull("temperature").alias("tn"),
        F.coalesce(F.isnan("temperature"), F.lit(False)).alias("tnan"),
        F.when(F.isnan("temperature"), F.lit(0.0)).otherwise(F.col("temperature")).cast("double").alias("t"),
    )


def _from_python(df: DataFrame, order_by: str) -> DataFrame:
    return df.select(
        F.col("o").alias(order_by),
        F.col("id"),
        F.when(~F.col("tsn"), F.col("ts")).alias("timestamp"),
        F.when(F.col("tn"), F.lit(None).cast("double"))
        .when(F.col("tnan"), F.lit(float("nan")))
        .otherwise(F.col("t"))
        .alias("temperature"),
    )


def _reading(id_, tsn, ts, tn, tnan, t) -> Reading:
    temp = None if tn else (math.nan if tnan else float(t))
    return {"id": id_, "timestamp": None if tsn else int(ts), "temperature": temp}


def _flat(acc: Reading) -> tuple:
    ts, t = acc["timestamp"], acc["temperature"]
    nan = t is not None and math.isnan(t)
    plain = 0.0 if t is None or nan else float(t)
    return (acc["id"], ts is None, 0 if ts is None else int(ts), t is None, nan, plain)


def _fold_runs(fn: Combine, with_bucket: bool):
    """Fold consecutive runs of one key (and bucket) in sorted input, across batches."""
    names = _ROW_NAMES + (["b", "hot"] if with_bucket else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        acc: Reading | None = None
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                g = (r.kv, r.kn, r.b) if with_bucket else (r.kv, r.kn)
                new = _reading(r.id, r.tsn, r.ts, r.tn, r.tnan, r.t)
                acc = new if g != current else fn(acc, new)
                current = g
                row = (r.o, r.kn, r.kv, *_flat(acc))
                out.append((*row, r.b, r.hot) if with_bucket else row)
            yield pd.DataFrame.from_records(out, columns=names)

    return run


def _exclusive_prefix(fn: Combine):
    """Per key, in bucket order: the fold of all earlier bucket totals (none for the first)."""
    names = ["kv", "kn", "b", "has_p", "p_id", "p_tsn", "p_ts", "p_tn", "p_tnan", "p_t"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        acc: Reading | None = None
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                total = _reading(r.id, r.tsn, r.ts, r.tn, r.tnan, r.t)
                if (r.kv, r.kn) != current:
                    current = (r.kv, r.kn)
                    out.append((r.kv, r.kn, r.b, False, None, True, 0, True, False, 0.0))
                    acc = total
                else:
                    out.append((r.kv, r.kn, r.b, True, *_flat(acc)))
                    acc = fn(acc, total)
            yield pd.DataFrame.from_records(out, columns=names)

    return run


def _apply_prefix(fn: Combine):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                acc = _reading(r.id, r.tsn, r.ts, r.tn, r.tnan, r.t)
                if r.has_p is not None and bool(r.has_p):
                    acc = fn(_reading(r.p_id, r.p_tsn, r.p_ts, r.p_tn, r.p_tnan, r.p_t), acc)
                out.append((r.o, r.kn, r.kv, *_flat(acc)))
            yield pd.DataFrame.from_records(out, columns=_ROW_NAMES)

    return run


def rolling_fold(
    readings: DataFrame,
    fn: Combine = keep_last_timestamp_and_max,
    key: str = "id",
    order_by: str = "seq",
    associative: bool = False,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """``order_by, id, timestamp, temperature``: the emitted accumulator after every reading."""
    d = _to_python(readings, key, order_by)
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole_keys = (
        d.repartition(parts, "kv", "kn")
        .sortWithinPartitions("kv", "kn", "o")
        .mapInPandas(_fold_runs(fn, with_bucket=False), _ROW)
    )
    if not associative:
        return _from_python(whole_keys, order_by)

    # 1. hot keys: more rows than one task should fold alone
    hot = (
        d.groupBy("kv", "kn")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > F.lit(bucket_rows))
        .select(F.col("kv").alias("h_kv"), F.col("kn").alias("h_kn"), F.lit(True).alias("h_hot"))
        .persist()  # small: at most rows / bucket_rows keys
    )
    if hot.isEmpty():  # no key exceeds the bound: fold every key whole, in one pass
        hot.unpersist()
        return _from_python(whole_keys, order_by)
    marked = d.join(hot, (F.col("kv") == F.col("h_kv")) & (F.col("kn") == F.col("h_kn")), "left").select(
        *_ROW_NAMES,
        F.when(F.col("h_hot"), F.floor(F.col("o") / F.lit(bucket_rows))).otherwise(F.lit(0)).cast("bigint").alias("b"),
        F.coalesce(F.col("h_hot"), F.lit(False)).alias("hot"),
    )
    # 2. fold every (key, bucket) run in parallel: final for cold keys, local for hot ones;
    #    materialised once in the checkpoint folder, since steps 3 to 5 read it again
    folded = (
        marked.repartition(parts, "kv", "kn", "b")
        .sortWithinPartitions("kv", "kn", "b", "o")
        .mapInPandas(_fold_runs(fn, with_bucket=True), _BUCKETED)
        .persist()
    )
    local = folded.checkpoint(eager=True)  # the write reads the cache instead of folding again
    folded.unpersist()
    hot_local = local.filter(F.col("hot"))
    # 3. each hot bucket's total is its local accumulator at its last row
    totals = (
        hot_local.groupBy("kv", "kn", "b")
        .agg(F.max_by(F.struct("id", "tsn", "ts", "tn", "tnan", "t"), "o").alias("x"))
        .select("kv", "kn", "b", "x.*")
    )
    # 4. exclusive prefix of the totals per hot key; one row per bucket, not per reading
    prefix = (
        totals.repartition(parts, "kv", "kn")
        .sortWithinPartitions("kv", "kn", "b")
        .mapInPandas(_exclusive_prefix(fn), _PREFIX)
        .withColumnsRenamed({"kv": "p_kv", "kn": "p_kn", "b": "p_b"})
    )
    # 5. a hot row emits f(prefix, local); a cold row its local accumulator
    cond = (F.col("kv") == F.col("p_kv")) & (F.col("kn") == F.col("p_kn")) & (F.col("b") == F.col("p_b"))
    joined = hot_local.join(prefix, cond, "left").select(
        *_ROW_NAMES, "has_p", "p_id", "p_tsn", "p_ts", "p_tn", "p_tnan", "p_t"
    )
    combined = joined.mapInPandas(_apply_prefix(fn), _ROW)
    cold = local.filter(~F.col("hot")).select(*_ROW_NAMES)
    return _from_python(cold.unionByName(combined), order_by)
