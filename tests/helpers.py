"""Comparison helpers: multisets of rows with nulls and NaN kept apart."""

import datetime
import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, type(x).__name__, str(x)) for x in r)


def bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in cur.fetchall()]


def assert_same(spark_df, con, sql):
    cols = spark_df.columns
    got = bag(spark_df.collect())
    want = bag(duck_rows(con, sql, cols))
    assert len(got) == len(want), (len(got), len(want))
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:3]
