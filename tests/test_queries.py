"""Every job at sf0.01 against plain SQL over the same tables (DuckDB), or a brute-force check."""

import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from rivulet.plans import broker, lines, readings, streams

TABLES = ["sensor_readings", "sensor_lines", "sensor_messages", "text_lines", "events", "documents"]

WITH_SQL = [
    (readings.map_project_query, readings.MAP_PROJECT_SQL),
    (readings.split_by_threshold_query, readings.SPLIT_BY_THRESHOLD_SQL),
    (readings.tag_counts_query, readings.TAG_COUNTS_SQL),
    (readings.union_streams_query, readings.UNION_STREAMS_SQL),
    (readings.connect_comap_query, readings.CONNECT_COMAP_SQL),
    (readings.events_connect_comap_query, readings.EVENTS_CONNECT_COMAP_SQL),
    (readings.rolling_count_query, readings.ROLLING_COUNT_SQL),
    (readings.rolling_max_query, readings.ROLLING_MAX_SQL),
    (readings.rolling_reduce_query, readings.ROLLING_REDUCE_SQL),
    (readings.rolling_reduce_custom_query, readings.ROLLING_REDUCE_SQL),
    (readings.events_rolling_max_query, readings.EVENTS_ROLLING_MAX_SQL),
    (readings.latest_max_query, readings.LATEST_MAX_SQL),
    (readings.latest_reduce_query, readings.LATEST_REDUCE_SQL),
    (lines.parse_readings_query, lines.PARSE_READINGS_SQL),
    (lines.flatmap_fields_query, lines.FLATMAP_FIELDS_SQL),
    (lines.filter_prefix_query, lines.FILTER_PREFIX_SQL),
    (lines.base_transforms_job_query, lines.BASE_TRANSFORMS_SQL),
    (lines.stream_parse_readings_query, lines.STREAM_PARSE_READINGS_SQL),
    (lines.split_side_outputs_job_query, lines.SPLIT_SIDE_OUTPUTS_SQL),
    (lines.connect_warnings_job_query, lines.CONNECT_WARNINGS_SQL),
    (lines.union_low_high_job_query, lines.UNION_LOW_HIGH_SQL),
    (lines.stream_file_lines_query, lines.STREAM_FILE_LINES_SQL),
    (lines.stream_rolling_max_job_query, lines.STREAM_ROLLING_MAX_JOB_SQL),
    (lines.stream_rolling_reduce_job_query, lines.STREAM_ROLLING_REDUCE_JOB_SQL),
    (broker.kafka_parse_readings_query, broker.KAFKA_PARSE_READINGS_SQL),
    (broker.kafka_high_temp_alerts_query, broker.KAFKA_HIGH_TEMP_ALERTS_SQL),
    (broker.kafka_max_per_sensor_query, broker.KAFKA_MAX_PER_SENSOR_SQL),
    (broker.stream_warning_journal_query, broker.STREAM_WARNING_JOURNAL_SQL),
    (broker.union_reading_sources_query, broker.UNION_READING_SOURCES_SQL),
    (streams.stream_rolling_count_query, readings.ROLLING_COUNT_SQL),
    (streams.stream_rolling_max_query, readings.ROLLING_MAX_SQL),
    (streams.stream_rolling_reduce_query, readings.ROLLING_REDUCE_SQL),
    (streams.stream_latest_reduce_upsert_query, streams.STREAM_LATEST_REDUCE_SQL),
    (streams.stream_split_to_tables_query, readings.SPLIT_BY_THRESHOLD_SQL),
    (streams.stream_warning_episodes_query, streams.STREAM_WARNING_EPISODES_SQL),
    (streams.stream_distinct_readings_query, streams.STREAM_DISTINCT_READINGS_SQL),
    (streams.stream_source_custom_query, streams.STREAM_SOURCE_CUSTOM_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_query_matches_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_daily_temperatures_match_sql(spark, sf001, con):
    # A mean depends on the order of its values in the last bits.
    got = broker.kafka_daily_temperatures_query(spark, sf001).withColumn("mean", F.round("mean", 6))
    assert_same(got, con, f"SELECT * REPLACE (round(mean, 6) AS mean) FROM ({broker.KAFKA_DAILY_TEMPERATURES_SQL})")


def java_double(x):
    """A JVM Double.toString-style rendering built from Python's shortest repr."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        if "e" in s:
            s = format(x, "f")
        return s if "." in s else s + ".0"
    sign, ds, e = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, ds))
    e10 = e + len(ds) - 1
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e10)


def _show(v):
    return "null" if v is None else v


def render_py(ident, ts, t):
    tt = "null" if t is None else java_double(t)
    return f"SensorReading{{id='{_show(ident)}', timestamp={_show(ts)}, temperature={tt}}}"


def test_render_readings_brute_force(spark, sf001):
    src = {r.seq: r for r in readings.readings(spark, sf001).collect()}
    got = readings.render_readings_query(spark, sf001).collect()
    assert len(got) == len(src)
    for r in got:
        s = src[r.seq]
        assert r.text == render_py(s.id, s.timestamp, s.temperature)
    sink = readings.kafka_sink_values_query(spark, sf001).collect()
    assert len(sink) == len(src) and all(r.topic == "sinktest" for r in sink)
    assert all(bytes(r.value).decode() == render_py(src[r.seq].id, src[r.seq].timestamp, src[r.seq].temperature)
               for r in sink)


def test_reformat_and_source_values(spark, sf001, con):
    parsed = {(r[0], r[1]): r for r in con.execute(broker.KAFKA_PARSE_READINGS_SQL).fetchall()}
    got = broker.kafka_reformat_messages_query(spark, sf001).collect()
    assert len(got) == len(parsed)
    for r in got:
        p = parsed[(r.partition, r.offset)]
        assert r.topic == "sinktest" and r.value == render_py(p[2], p[3], p[4])
    raw = con.execute(
        "SELECT DISTINCT \"partition\", \"offset\", value FROM sensor_messages WHERE topic = 'sensor'"
    ).fetchall()
    want = {(p, o): (None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, v in raw}
    src = {(r.partition, r.offset): r.line for r in broker.kafka_source_values_query(spark, sf001).collect()}
    assert src == want


def test_task_index_jobs(spark, sf001):
    rich = readings.rich_map_partition_query(spark, sf001).collect()
    assert len(rich) == readings.readings(spark, sf001).count()
    assert len({r.seq for r in rich}) == len(rich) and {r.task for r in rich} == {0, 1, 2, 3}
    job = lines.rich_function_job_query(spark, sf001).collect()
    parsed = lines.parse_readings_query(spark, sf001).filter("valid").count()
    assert len(job) == parsed == len({r.line_id for r in job})
    assert {r.task for r in job} <= {0, 1, 2, 3}


def test_strict_parse_fails_naming_a_line(spark, sf001):
    with pytest.raises(Exception, match="line_id="):
        lines.parse_readings_strict_query(spark, sf001).count()
    clean = spark.createDataFrame([(1, "s,1,2.0"), (2, "t,-5,NaN")], "line_id bigint, line string")
    assert [tuple(r) for r in lines.parse_strict(clean).orderBy("line_id").collect()][0] == (1, "s", 1, 2.0)
