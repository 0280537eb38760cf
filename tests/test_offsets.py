"""Audit of offsets against a walk over all of them, on records made up for the test."""

import random
from collections import Counter

import duckdb
import pytest

from helpers import assert_same, bag
from rivulet.operators.offsets import offset_audit
from rivulet.plans import broker


def walk(rows):
    found = []
    for place in {r[:2] for r in rows}:
        seen = Counter(r[2] for r in rows if r[:2] == place)
        kinds = {o: "missing" if not seen[o] else "repeated" if seen[o] > 1 else "" for o in range(min(seen), max(seen) + 1)}
        for o, kind in kinds.items():
            if kind and kinds.get(o - 1) != kind:
                last = o
                while kinds.get(last + 1) == kind:
                    last += 1
                found.append((*place, kind, o, last))
    return found


@pytest.mark.parametrize("length", [1, 4, 7, 1 << 20])
def test_ranges_match_a_walk_over_all_offsets(spark, length):
    rng = random.Random(length)
    rows = [(t, p, o) for t in "ab" for p in (0, 1) for o in range(5, 120) for _ in range(rng.choice([0, 1, 2, 2]))]
    rows += [("c", 0, o) for o in range(40)] * 2 + [("d", 0, 3)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    assert bag(offset_audit(records, length).collect()) == bag(walk(rows))


def test_long_gaps_are_one_range(spark):
    records = spark.createDataFrame([("a", 0, 0), ("a", 0, 10**13)], "topic string, partition int, offset bigint")
    assert [tuple(r) for r in offset_audit(records).collect()] == [("a", 0, "missing", 1, 10**13 - 1)]


def test_given_records_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{sf001}/sensor_messages.parquet')")
    assert_same(broker.topic_offset_audit_query(spark, sf001), con, broker.TOPIC_OFFSET_AUDIT_SQL)
