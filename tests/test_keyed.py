import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixtures import READINGS_SCHEMA, sensor_rows
from rivulet.operators.fold import keep_last_timestamp_and_max, rolling_fold
from rivulet.operators.keyed import latest_max, latest_reduce, rolling_count, rolling_max, rolling_reduce


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def py_max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return math.nan
    return max(a, b)


def brute_rolling(rows):
    """Plain Python fold per key in seq order: (count, first ts, own ts, running max)."""
    state = {}
    out = {}
    for seq, ident, ts, t in sorted(rows):
        cnt, first, mx = state.get(ident, (0, ts, None))
        cnt, mx = cnt + 1, py_max(mx, t)
        state[ident] = (cnt, first, mx)
        out[seq] = (ident, cnt, first, ts, mx)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_sensor_sample_rolling_max_and_reduce(spark):
    df = spark.createDataFrame(sensor_rows(), READINGS_SCHEMA)
    mx = by_seq(rolling_max(df))
    red = by_seq(rolling_reduce(df))
    first, own = {"probe_21": 1772400130, "probe_2": 1772400100, "probe_5": 1772400145}, sensor_rows()
    assert [mx[s].timestamp for s in range(1, 8)] == [first[r[1]] for r in own]
    assert [red[s].timestamp for s in range(1, 8)] == [r[2] for r in own]
    temps = [-3.5, 31.25, 18.75, 18.75, 44.5, 31.25, 47.0]
    assert [mx[s].temperature for s in range(1, 8)] == temps
    assert [red[s].temperature for s in range(1, 8)] == temps
    last = {r.id: r for r in latest_reduce(df).collect()}
    assert last["probe_21"].timestamp == 1772400170 and last["probe_21"].temperature == 18.75
    assert {r.id: r.timestamp for r in latest_max(df).collect()} == first


def test_nan_and_null_in_running_max(spark):
    rows = [(1, "a", 1, 1.0), (2, "a", 2, math.nan), (3, "a", 3, 2.0),
            (4, "b", None, 1.0), (5, "b", 5, None), (6, "b", 6, 2.0), (7, None, 7, None), (8, None, 8, 3.0)]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    for fn in (rolling_max, rolling_reduce):
        got = by_seq(fn(df, bucket_rows=2))
        assert got[1].temperature == 1.0 and math.isnan(got[2].temperature) and math.isnan(got[3].temperature)
        assert [got[s].temperature for s in (4, 5, 6)] == [1.0, 1.0, 2.0]
        assert got[7].temperature is None and got[8].temperature == 3.0 and got[8].id is None
    first = by_seq(rolling_max(df, bucket_rows=2))
    assert first[6].timestamp is None and first[8].timestamp == 7


def random_rows(seed, n, keys):
    rng = random.Random(seed)
    temps = [None, math.nan, 30.0, -0.0, 1e7]
    ids = [None, "hot", "Hot", " hot"] + [f"s{i}" for i in range(keys)]
    rows = []
    for seq in rng.sample(range(n * 3), n):
        ident = "hot" if rng.random() < 0.4 else rng.choice(ids)
        t = rng.choice(temps) if rng.random() < 0.2 else round(rng.uniform(-10, 60), 1)
        ts = None if rng.random() < 0.05 else rng.randrange(10**9, 2 * 10**9)
        rows.append((seq, ident, ts, t))
    return rows


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10**6), bucket=st.sampled_from([1, 3, 17, 1 << 20]))
def test_skew_split_scans_equal_a_python_fold(spark, seed, bucket):
    rows = random_rows(seed, 120, 5)
    want = brute_rolling(rows)
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    cnt = by_seq(rolling_count(df, bucket_rows=bucket))
    mx = by_seq(rolling_max(df, bucket_rows=bucket))
    red = by_seq(rolling_reduce(df, bucket_rows=bucket))
    for seq, (ident, c, first, own, m) in want.items():
        assert cnt[seq].cnt == c and cnt[seq].id == ident
        assert mx[seq].timestamp == first and same(mx[seq].temperature, m)
        assert red[seq].timestamp == own and same(red[seq].temperature, m)


@pytest.mark.parametrize("associative,bucket", [(False, 1 << 20), (True, 5), (True, 30), (True, 1 << 20)])
def test_rolling_fold_equals_python_fold(spark, associative, bucket):
    rows = random_rows(7, 200, 6)
    want = brute_rolling(rows)
    df = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(7)
    got = by_seq(rolling_fold(df, keep_last_timestamp_and_max, associative=associative, bucket_rows=bucket))
    assert len(got) == len(rows)
    for seq, (ident, _c, _first, own, m) in want.items():
        assert got[seq].id == ident and got[seq].timestamp == own and same(got[seq].temperature, m)


def test_fold_with_small_arrow_batches(spark):
    rows = random_rows(11, 150, 2)
    want = brute_rolling(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        df = spark.createDataFrame(list(reversed(rows)), READINGS_SCHEMA)
        got = by_seq(rolling_fold(df, keep_last_timestamp_and_max))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for seq, (_i, _c, _f, own, m) in want.items():
        assert got[seq].timestamp == own and same(got[seq].temperature, m)


def test_custom_combine_function(spark):
    def keep_first_and_sum(acc, new):
        t = (acc["temperature"] or 0.0) + (new["temperature"] or 0.0)
        return {"id": acc["id"], "timestamp": acc["timestamp"], "temperature": t}

    df = spark.createDataFrame(sensor_rows(), READINGS_SCHEMA)
    got = by_seq(rolling_fold(df, keep_first_and_sum))
    assert got[4].timestamp == 1772400130 and got[4].temperature == -3.5 + 18.75 + 12.0


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("bucket", [1, 4, 1 << 20])
def test_rolling_sum_equals_python_sum(spark, bucket):
    from rivulet.operators.keyed import rolling_sum

    rows = random_rows(3, 150, 4) + [(10**6, "inf", 1, math.inf), (10**6 + 1, "inf", 2, -math.inf)]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = by_seq(rolling_sum(df, bucket_rows=bucket))
    totals = {}
    for seq, ident, _ts, t in sorted(rows):
        if t is not None:
            totals[ident] = t if totals.get(ident) is None else totals[ident] + t
        else:
            totals.setdefault(ident, None)
        assert close(got[seq].temperature, totals[ident]), (seq, got[seq].temperature, totals[ident])


def test_summaries_of_hot_keys_shuffle_no_rows(spark):
    """The rows are dealt out once; what came before each bucket is summed up where they lay."""
    readings = spark.range(1000).selectExpr("id AS seq", "'a' AS id", "id AS timestamp", "double(id) AS temperature")
    plan = rolling_max(readings, bucket_rows=100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
