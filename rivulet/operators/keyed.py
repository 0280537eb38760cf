"""Per-key aggregates: rolling (one row out per row in) and latest (one row per key).

Rolling aggregates follow a keyed stream: after every record, emit the key's
aggregate so far.  A plain ``Window.partitionBy(key)`` would put a whole key
in one task, and one sensor may carry a third of all readings.  So the
running scan is split:

1. a per-key row count (partial aggregation, one row per key) finds the hot
   keys, those with more rows than ``bucket_rows``.  The list is counted and
   broadcast up to :data:`MAX_BROADCAST_KEYS`, beyond which it is joined by a
   shuffle; either way the rows are then dealt out by key and bucket;
2. a hot key's rows are cut into buckets, ranges of the order column, so
   each ``(key, bucket)`` window holds at most ``bucket_rows`` rows; a cold
   key stays whole, and is within that bound by definition;
3. for hot keys only, a ``groupBy(key, bucket)`` summary and an exclusive
   running window over each key's buckets give what came before each
   bucket: one row per hot bucket, not per record;
4. that prefix is joined back on ``(key, bucket)``; the rows are already
   hash-partitioned on exactly those columns by step 2's window, so only
   the small prefix table moves.  Cold keys need no prefix.

Counts and maxima combine across buckets, so results equal the plain window.
Double sums depend on how they are grouped, in the last bits; so for sums all
keys are cut into buckets, and a key's sums don't depend on its size.  Latest-state aggregates are native
``groupBy`` aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of one key in one window task; keys with more are split by order ranges.
DEFAULT_BUCKET_ROWS = 1 << 20
#: Most hot keys sent to every task (some tens of MB).
MAX_BROADCAST_KEYS = 500_000


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def running_scan(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str | Sequence[str],
    *,
    bucket: Column | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    count_as: str | None = None,
    max_of: str | None = None,
    max_as: str | None = None,
    first_of: str | None = None,
    first_as: str | None = None,
    sum_of: str | None = None,
    sum_as: str | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order_by`` order, skew-safely.

    ``count_as``: rows of the key up to and including this one.
    ``max_as``: maximum of ``max_of`` so far (nulls skipped, NaN above all).
    ``first_as``: ``first_of`` of the key's first row (null if that is null).
    ``sum_as``: sum of ``sum_of`` so far (nulls skipped; null before the first
    value).  Floating-point sums are grouped by bucket, so they may differ from
    a row-by-row sum in the last bits.

    ``order_by`` must be unique within a key.  ``bucket`` must be a
    non-decreasing function of ``order_by`` that puts at most
    ``bucket_rows`` rows of a key together; by default it is the first order
    column divided by ``bucket_rows``.  Null keys form one key.
    """
    keys = _names(key)
    order = _names(order_by)
    if bucket is None:
        bucket = F.floor(F.col(order[0]).cast("bigint") / F.lit(bucket_rows))
    kv = [f"__kv{i}" for i in range(len(keys))]
    kn = [f"__kn{i}" for i in range(len(keys))]
    kcols = [*kv, *kn]
    # Non-null stand-ins for the key, so every join below is a plain equi-join
    # on the very columns the window partitions by.
    base = df.select(
        "*",
        *[F.coalesce(F.col(k), F.lit("")).alias(v) for k, v in zip(keys, kv)],
        *[F.isnull(F.col(k)).alias(n) for k, n in zip(keys, kn)],
    )
    group = [*kcols, "__b"]
    if sum_as:
        marked = base.withColumn("__hot", F.lit(True))
    else:
        hot = (
            base.groupBy(*kcols)
            .agg(F.count(F.lit(1)).alias("__rows"))
            .filter(F.col("__rows") > F.lit(bucket_rows))
            .select(*[F.col(c).alias(f"__h{c}") for c in kcols], F.lit(True).alias("__hot"))
            .persist()
        )
        if hot.count() <= MAX_BROADCAST_KEYS:
            hot = F.broadcast(hot)
        marked = base.join(hot, [F.col(c) == F.col(f"__h{c}") for c in kcols], "left")
    dealt = marked.select(
        *base.columns,
        F.coalesce(F.col("__hot"), F.lit(False)).alias("__hot"),
        F.when(F.col("__hot"), bucket).otherwise(F.lit(0)).cast("bigint").alias("__b"),
    )

    w_in = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one numeric order column keeps the buffer fixed-width (hash aggregate, no sort)
    by = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    local: list[Column] = []
    summary: list[Column] = []
    if count_as:
        local.append(F.count(F.lit(1)).over(w_in).alias("__lc"))
        summary.append(F.count(F.lit(1)).alias("__n"))
    if max_as:
        local.append(F.max(max_of).over(w_in).alias("__lm"))
        summary.append(F.max(max_of).alias("__m"))
    if sum_as:
        local.append(F.sum(sum_of).over(w_in).alias("__ls"))
        summary.append(F.max_by("__ls", by).alias("__s"))
    if first_as:
        local.append(F.first(first_of).over(w_in).alias("__lf"))
        summary.append(F.min_by(F.col(first_of), by).alias("__f"))
    rows = dealt.repartition(*group).select("*", *local)

    w_prev = Window.partitionBy(*kcols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    w_first = Window.partitionBy(*kcols).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_cols: list[Column] = [F.col(c).alias(f"__p{c}") for c in group] + [F.lit(True).alias("__has_p")]
    if count_as:
        prefix_cols.append(F.coalesce(F.sum("__n").over(w_prev), F.lit(0)).alias("__pn"))
    if max_as:
        prefix_cols.append(F.max("__m").over(w_prev).alias("__pm"))
    if sum_as:
        prefix_cols.append(F.sum("__s").over(w_prev).alias("__ps"))
    if first_as:
        prefix_cols.append(F.first("__f").over(w_first).alias("__pf"))
    # Summed up where the rows lie, so that only partial aggregates of the buckets are shuffled.  A sum of doubles would
    # then depend on where that is, so a bucket's sum is the running one after its last row.
    summed = rows if sum_as else dealt.filter(F.col("__hot"))
    prefix = summed.groupBy(*group).agg(*summary).select(*prefix_cols)

    joined = rows.join(prefix, [F.col(c) == F.col(f"__p{c}") for c in group], "left")
    out: list[Column] = [F.col(c) for c in df.columns]
    if count_as:
        out.append((F.coalesce(F.col("__pn"), F.lit(0)) + F.col("__lc")).alias(count_as))
    if max_as:
        out.append(F.greatest(F.col("__pm"), F.col("__lm")).alias(max_as))
    if sum_as:
        both_null = F.col("__ps").isNull() & F.col("__ls").isNull()
        total = F.coalesce(F.col("__ps"), F.lit(0)) + F.coalesce(F.col("__ls"), F.lit(0))
        out.append(F.when(~both_null, total).alias(sum_as))
    if first_as:
        out.append(F.when(F.col("__has_p"), F.col("__pf")).otherwise(F.col("__lf")).alias(first_as))
    return joined.select(*out)


def rolling_count(
    readings: DataFrame, key: str = "id", order_by: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """``order_by, key, cnt``: the key's number of rows so far, after every row."""
    out = running_scan(readings.select(order_by, key), key, order_by, bucket_rows=bucket_rows, count_as="cnt")
    return out.select(order_by, key, "cnt")


def rolling_max(
    readings: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order_by: str = "seq",
    ts_col: str = "timestamp",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Rolling maximum: ``seq, id, timestamp, temperature`` after every reading.

    The timestamp is that of the key's first reading (the fields a rolling
    max does not aggregate stay those of the key's first record); the
    temperature is the maximum so far.
    """
    out = running_scan(
        readings.select(order_by, key, ts_col, value),
        key,
        order_by,
        bucket_rows=bucket_rows,
        max_of=value,
        max_as="__max",
        first_of=ts_col,
        first_as="__first",
    )
    return out.select(order_by, key, F.col("__first").alias(ts_col), F.col("__max").alias(value))


def rolling_reduce(
    readings: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order_by: str = "seq",
    ts_col: str = "timestamp",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Rolling fold keeping each reading's own timestamp and the maximum so far."""
    out = running_scan(
        readings.select(order_by, key, ts_col, value),
        key,
        order_by,
        bucket_rows=bucket_rows,
        max_of=value,
        max_as="__max",
    )
    return out.select(order_by, key, ts_col, F.col("__max").alias(value))


def rolling_sum(
    readings: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order_by: str = "seq",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Rolling sum: ``order_by, key, value`` with the key's sum of ``value`` so far, after every row."""
    out = running_scan(
        readings.select(order_by, key, value), key, order_by, bucket_rows=bucket_rows, sum_of=value, sum_as="__sum"
    )
    return out.select(order_by, key, F.col("__sum").alias(value))


def latest_max(
    readings: DataFrame, key: str = "id", value: str = "temperature", order_by: str = "seq", ts_col: str = "timestamp"
) -> DataFrame:
    """Final state of :func:`rolling_max`: one row per key."""
    return readings.groupBy(key).agg(
        F.min_by(ts_col, order_by).alias(ts_col), F.max(value).alias(value)
    )


def latest_reduce(
    readings: DataFrame, key: str = "id", value: str = "temperature", order_by: str = "seq", ts_col: str = "timestamp"
) -> DataFrame:
    """Final state of :func:`rolling_reduce`: last-arrived timestamp and maximum per key."""
    return readings.groupBy(key).agg(
        F.max_by(ts_col, order_by).alias(ts_col), F.max(value).alias(value)
    )


def latest_max_and_count(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Per key: highest value and number of readings."""
    return readings.groupBy(key).agg(F.max(value).alias(value), F.count(F.lit(1)).alias("readings"))


def tag_counts(tagged: DataFrame, key: str = "id", tag_col: str = "tag") -> DataFrame:
    """Readings per ``(key, tag)`` pair that occurs, a null tag included."""
    return tagged.groupBy(key, tag_col).agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(
    tokens: DataFrame,
    word_col: str = "word",
    order_by: Sequence[str] = ("line_id", "pos"),
    bucket_rows: int = 1 << 16,
) -> DataFrame:
    """After every token, in ``order_by`` order, the number of occurrences of its word so far.

    Buckets are ranges of the first order column (lines), so a hot word is
    spread over many tasks.
    """
    order = list(order_by)
    return running_scan(tokens, word_col, order, bucket_rows=bucket_rows, count_as="cnt")
