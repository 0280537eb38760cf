import math
import os

import pandas as pd
import pytest

from fixtures import READINGS_SCHEMA
from helpers import bag
from rivulet.plans.streams import (
    append_to_files,
    distinct_readings_job,
    latest_reduce_upserts,
    split_to_tables,
    warning_episodes_job,
)
from rivulet.sinks.tables import read_batch_table, read_upserted
from rivulet.sources.files import table_stream
from rivulet.sources.seq_range import seq_range_stream
from rivulet.streaming.run import run_available

# Made-up readings for the tests: a hot key, null and NaN temperatures, null ids and timestamps.
ROWS = [
    (i, ["a", "b", None, "a", "c", "a"][i % 6], None if i % 11 == 0 else 1000 + i,
     [None, math.nan, 30.0, 12.5, 41.0, 29.9, 7.0][i % 7])
    for i in range(60)
]


def land(spark, folder, rows, name):
    """Write one landed Parquet file of rows into folder (one file per call)."""
    tmp = folder + "-tmp-" + name
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_seq_range_source_resumes_without_repeats(spark, scratch):
    path = f"{scratch}/readings"
    spark.createDataFrame(ROWS, READINGS_SCHEMA).coalesce(1).write.parquet(path)
    out, ck = f"{scratch}/served", f"{scratch}/served-ck"
    for end in (17, 17, 45, 60):
        run_available(append_to_files(seq_range_stream(spark, path, end=end, num_partitions=3), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == 60
    assert bag(got.collect()) == bag(ROWS)
    batches = [f for f in os.listdir(f"{ck}/offsets") if f.isdigit()]
    assert len(batches) == 3


def test_upserted_state_and_split_tables(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, ROWS[:30], "f1")
    src = table_stream(spark, landing, READINGS_SCHEMA)
    run_available(latest_reduce_upserts(src, f"{scratch}/state", f"{scratch}/state-ck"),
                  split_to_tables(src, f"{scratch}/tables", f"{scratch}/tables-ck"))
    land(spark, landing, ROWS[30:], "f2")
    src = table_stream(spark, landing, READINGS_SCHEMA)
    run_available(latest_reduce_upserts(src, f"{scratch}/state", f"{scratch}/state-ck"),
                  split_to_tables(src, f"{scratch}/tables", f"{scratch}/tables-ck"))
    state = {r.id: r for r in read_upserted(spark, f"{scratch}/state", "id").collect()}
    last = {}
    for seq, ident, ts, t in ROWS:
        last[ident] = ts
    assert {k: v.timestamp for k, v in state.items()} == last
    assert math.isnan(state["a"].temperature)
    main = read_batch_table(spark, f"{scratch}/tables/main")
    low = read_batch_table(spark, f"{scratch}/tables/low")
    high = read_batch_table(spark, f"{scratch}/tables/high")
    assert main.count() == 60
    assert low.count() + high.count() == sum(1 for r in ROWS if r[3] is not None)
    assert main.select("seq").distinct().count() == 60


def run_in_two_parts(spark, scratch, job, rows, cuts):
    """Land ``rows`` in files cut at ``cuts``; run ``job`` after the second file and again, restarted, after the last."""
    edges = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        land(spark, f"{scratch}/landing", rows[a:b], f"f{i}")
        if i == 1 or b == len(rows):
            source = table_stream(spark, f"{scratch}/landing", READINGS_SCHEMA, max_files_per_trigger=1)
            run_available(job(source, f"{scratch}/table", f"{scratch}/table-ck"))
    return f"{scratch}/table"


def episodes_of(rows):
    found, open_ones = [], {}
    for seq, ident, _, t in rows:
        if t is None:
            continue
        if t < 30:
            if ident in open_ones:
                open_ones.pop(ident)[-1] = True
            continue
        if ident not in open_ones:
            open_ones[ident] = [ident, seq, seq, 0, t, False]
            found.append(open_ones[ident])
        e = open_ones[ident]
        e[2], e[3] = seq, e[3] + 1
        e[4] = t if math.isnan(t) or t > e[4] else e[4]
    return found


def test_warning_episodes_go_on_across_batches_and_restarts(spark, scratch):
    # Made-up readings: a sensor that stays high across files, one that ends in the next file, one without a null-free row.
    extra = [(60, "long", 1, 31.0), (61, "brief", 1, 50.0), (62, "none", 1, None), (63, "long", 1, None)]
    extra += [(64, "long", 1, 35.5), (65, "brief", 1, 3.0), (66, "brief", 1, math.inf), (67, "long", 1, 30.0)]
    rows = [*ROWS, *extra]
    path = run_in_two_parts(spark, scratch, warning_episodes_job, rows, (7, 30, 62, 64))
    got = read_upserted(spark, path, "first_seq")
    got = got.select("id", "first_seq", "last_seq", "readings", "temperature", "ended").collect()
    assert bag(got) == bag(map(tuple, episodes_of(rows)))
    assert ("long", 60, 67, 3, 35.5, False) in map(tuple, got)


def test_repeated_readings_are_stored_once(spark, scratch):
    # Made-up readings: each kind of equal value, repeated within a file and after a restart.
    kinds = [("a", 1, 0.0), ("a", 1, -0.0), ("a", 1, math.nan), (None, None, None), ("A", 1, 0.0), ("a", 2, 0.0), ("", 1, None)]
    rows = [(i, *kinds[i * 3 % 7]) for i in range(40)]
    first = {}
    for seq, ident, ts, t in rows:
        first.setdefault((ident, ts, "NaN" if t is not None and math.isnan(t) else t), (seq, ident, ts, t))
    path = run_in_two_parts(spark, scratch, distinct_readings_job, rows, (4, 6, 20))
    got = read_batch_table(spark, path).collect()
    assert bag(got) == bag(first.values()) and len(got) == 6
