"""Retries, outages, own levels and trends against plain loops, on records and lines made up for the test."""

import datetime
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import duckdb
import pytest

from helpers import assert_same, bag
from rivulet.operators.levels import above_own_level
from rivulet.operators.trends import trending
from rivulet.plans import common, monitoring
from rivulet.plans.broker import messages_stream
from rivulet.plans.common import MESSAGES_SCHEMA
from rivulet.sources.files import table_stream
from rivulet.streaming.run import run_available

START = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def land(spark, folder, records):
    """Records given as topic, offset, body and minutes after the start."""
    rows = [
        (None, None if body is None else bytearray(body.encode()), topic, 0, offset, START + datetime.timedelta(minutes=m), 0)
        for topic, offset, body, m in records
    ]
    spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return table_stream(spark, folder, MESSAGES_SCHEMA)


def test_landed_records_come_in_few_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "BYTES_PER_BATCH", 1)  # the bound of jobs that hold a key's rows in memory
    for i in range(3):
        land(spark, f"{scratch}/sensor_messages.parquet", [("sensor", i, "a,1,2.5", 0)])
    sizes = []
    stream = messages_stream(spark, scratch).writeStream.option("checkpointLocation", f"{scratch}/checkpoint")
    run_available(stream.foreachBatch(lambda df, _: sizes.append(df.count())))
    assert sizes == [3]


def test_retries_meet_earlier_and_later_originals(spark, scratch):
    def report(records):
        stream = land(spark, f"{scratch}/landing", records)
        run_available(*monitoring.match_retries_job(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
        return {r["offset"]: r["originals"] for r in monitoring.retried_readings(spark, f"{scratch}/out").collect()}

    first = [("sensor", 0, "a,1,2.5", 0), ("sensor", 1, "a,1,NaN", 0), ("sensor", 2, "a,1,x", 0), ("sensor", 3, "a,1,-0.0", 0)]
    first += [("sensor-retry", i, body, 0) for i, body in enumerate(["a,1,2.50", "a,1,NaN", "a,1,0", "b,1,7", "b", None, "a,2,2.5"])]
    assert report(first) == {0: 1, 1: 1, 2: 1, 3: 0, 6: 0}
    later = [("sensor", 4, "b,1,7,more", 1), ("sensor", 5, "a,1,2.5", 1), ("sensor-retry", 7, "b,1,7.0", 1), ("other", 0, "a,2,2.5", 1)]
    assert report(later) == {0: 2, 1: 1, 2: 1, 3: 1, 6: 0, 7: 1}
    bad = spark.read.parquet(f"{scratch}/out/quarantine").select("topic", "offset").collect()
    assert bag(bad) == [("sensor", 2), ("sensor-retry", 4), ("sensor-retry", 5)]


def silences(records, limit):
    """Outages in minutes, by walking along each sensor's times."""
    times, newest = defaultdict(list), max(m for *_, m in records)
    for _, _, body, m in records:
        if "," in body:
            times[body.split(",")[0]].append(m)
    found = set()
    for sensor, seen in times.items():
        seen = sorted(seen)
        found |= {(sensor, a, b) for a, b in zip(seen, seen[1:]) if b - a > limit}
        found |= {(sensor, seen[-1], None)} if newest - seen[-1] > limit else set()
    return found


def test_late_records_correct_outages(spark, scratch):
    rng = random.Random(4)
    sent = [("sensor", i, f"s{rng.randrange(5)},1,1.0", rng.randrange(900)) for i in range(90)]
    sent += [("sensor", 90, "s0,1,1.0", 1000), ("sensor", 91, "s1,1,1.0", 1060), ("sensor", 92, "unreadable", 1100)]
    rng.shuffle(sent)
    for first, landed in ((0, 30), (30, 60), (60, 93)):
        stream = land(spark, f"{scratch}/landing", sent[first:landed])
        run_available(*monitoring.outages_job(stream, f"{scratch}/out", f"{scratch}/checkpoint", limit_seconds=3600))
        rows = monitoring.sensor_outages(spark, f"{scratch}/out", 3600).selectExpr(
            "id", *(f"(unix_seconds({c}) - {int(START.timestamp())}) div 60" for c in ("silent_from", "silent_to"))
        )
        got = [tuple(r) for r in rows.collect()]
        assert len(got) == len(set(got)) and set(got) == silences(sent[:landed], 60)


@pytest.mark.parametrize("parts", [1, 7])
def test_readings_above_their_own_level(spark, parts):
    rng = random.Random(parts)
    sizes = {None: 3_000, "hot": 60_000, "few": 40, "some": 150, "same": 500}
    odd = [None, math.nan, math.inf, -math.inf]
    rows = [(k, float(rng.randrange(20_000)) if k != "same" else 5.0) for k, n in sizes.items() for _ in range(n)]
    rows += [(k, v) for k in ("some", "hot") for v in odd] + [("empty", None), ("empty", math.nan)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    table = spark.createDataFrame(rows, "seq long, id string, temperature double").repartition(parts)
    found = {r["seq"] for r in above_own_level(table).collect()}
    values = defaultdict(list)
    for seq, key, value in rows:
        if value is None or math.isnan(value):
            assert seq not in found
        else:
            values[key].append((value, seq))
    for key, listed in values.items():
        lower, counts = 0, Counter(v for v, _ in listed)
        level = {}
        for value in sorted(counts):
            level[value] = lower / len(listed)
            lower += counts[value]
        assert all(seq in found for v, seq in listed if level[v] > 0.9905), key
        assert not any(seq in found for v, seq in listed if level[v] < 0.9895), key
        out = [v for v, seq in listed if seq not in found]
        assert all(v > max(out) for v, seq in listed if seq in found), key


def test_trends_match_exact_fractions(spark):
    rng = random.Random(9)
    counts = {(d, w): rng.randrange(1, 9) for d in (1, 2, 5, 6) for w in "abcdefghé" if rng.random() < 0.8}
    rows = [(datetime.date(2026, 3, d), w, n) for (d, w), n in counts.items()]
    got = trending(spark.createDataFrame(rows, "day date, word string, cnt long"), 3).collect()
    want = []
    for before, day in ((1, 2), (2, 5), (5, 6)):
        total = {d: sum(n for (x, _), n in counts.items() if x == d) for d in (before, day)}
        gains = [
            (Fraction(counts.get((before, w), 0), total[before]) - Fraction(n, total[day]), w, n)
            for (d, w), n in counts.items() if d == day
        ]
        best = [g for g in sorted(gains) if g[0] < 0][:3]
        want += [(day, i + 1, w, n, pytest.approx(float(-g))) for i, (g, w, n) in enumerate(best)]
    assert sorted((r["day"].day, *r[1:]) for r in got) == want


@pytest.mark.parametrize(
    "query, sql",
    [
        (monitoring.kafka_match_retries_query, monitoring.KAFKA_MATCH_RETRIES_SQL),
        (monitoring.kafka_sensor_outages_query, monitoring.KAFKA_SENSOR_OUTAGES_SQL),
    ],
)
def test_given_tables_match_sql(spark, sf001, query, sql):
    con = duckdb.connect()
    for name in ("sensor_messages", "text_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    result = query(spark, sf001)
    assert result.count() > 0
    assert_same(result, con, sql)
