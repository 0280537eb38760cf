"""A user's fold on a stream against the same fold over the whole table, on readings made up for the test."""

import math

from fixtures import READINGS_SCHEMA
from helpers import bag
from rivulet.operators.fold import keep_last_timestamp_and_max, rolling_fold
from rivulet.plans.streams import fold_job, smoothing
from rivulet.sources.files import table_stream
from rivulet.streaming.fold import folding
from test_streaming import ROWS, land

BIG = 2**62 + 1


def folded(spark, scratch, rows, fold, result):
    """Three batches, each by a job that was started again on the same checkpoint."""
    for i in range(3):
        land(spark, f"{scratch}/in", rows[i * 20 : i * 20 + 20], f"f{i}")
        stream = table_stream(spark, f"{scratch}/in", READINGS_SCHEMA)
        job = fold_job(stream, fold, result, f"{scratch}/out", f"{scratch}/ck")
        job.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{scratch}/out")


def test_fold_equals_the_batch_fold_over_batches_and_restarts(spark, scratch):
    rows = [(s, i, BIG if s == 21 else ts, t) for s, i, ts, t in ROWS]
    found = folded(spark, scratch, rows, folding(keep_last_timestamp_and_max), "timestamp bigint, temperature double")
    want = rolling_fold(spark.createDataFrame(rows, READINGS_SCHEMA))
    assert bag(found.select("seq", "id", "timestamp", "temperature").collect()) == bag(want.collect())


def test_smoothed_temperatures(spark, scratch):
    rows = [*ROWS[:57], (57, "d", 1, math.inf), (58, "d", None, 8.0), (59, "d", 2, -math.inf)]
    found = folded(spark, scratch, rows, smoothing(), "smoothed double").select("seq", "id", "timestamp", "smoothed")
    now, want = {}, []
    for seq, key, ts, t in rows:
        if t is not None and math.isfinite(t):
            now[key] = t if key not in now else 0.9 * now[key] + 0.1 * t
        want.append((seq, key, ts, now.get(key)))
    assert bag(found.collect()) == bag(want)


def test_results_may_hold_more_than_they_show(spark, scratch):
    def spread(result, new):
        seen = (result or {"seen": set()})["seen"] | {new["temperature"] is None}
        return {"seen": seen, "kinds": len(seen), "nan": math.nan}

    found = folded(spark, scratch, ROWS, spread, "kinds int, nan float")
    assert found.columns == ["seq", "id", "timestamp", "temperature", "kinds", "nan"]
    assert bag(found.select("seq", "id", "timestamp", "temperature").collect()) == bag(ROWS)
    assert {(r["kinds"], str(r["nan"])) for r in found.collect()} == {(1, "nan"), (2, "nan")}
