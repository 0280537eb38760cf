"""Jobs over folder tables, restarts, crowded keys and odd inputs."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import READINGS_SCHEMA
from helpers import bag
from rivulet.functions.readings import shortest_decimal
from rivulet.operators.keyed import rolling_count, rolling_sum
from rivulet.plans import broker, lines, readings, streams
from rivulet.plans.common import LINES_SCHEMA, MESSAGES_SCHEMA
from rivulet.sinks.tables import append_to_files, read_batch_table, read_upserted
from rivulet.sources.files import read_text_folder, table_stream
from rivulet.sources.seq_range import seq_range_stream
from rivulet.streaming.run import run_available

# Made-up lines for the tests: readings and lines that do not parse.
LINES = ["probe_1,1772400100,31.5", "probe_1,x,1.0", "probe_2,1772400101, 7 ", "", "probe_2,1772400102,NaN,more", "probe_3"]


def land_lines(spark, folder, first):
    rows = [(first + i, f"/{first}.txt", i + 1, line, None) for i, line in enumerate(LINES)]
    frame = spark.createDataFrame(rows, LINES_SCHEMA).withColumn("file_modified", F.timestamp_seconds("line_id"))
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_streams_read_tables_of_part_files(spark, data_root, scratch):
    source = spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet")
    source.repartition(4).write.parquet(f"{scratch}/sensor_readings.parquet")
    got = streams.stream_split_to_tables_query(spark, scratch)
    assert bag(got.drop("tag").collect()) == bag(source.collect())


def test_line_jobs_resume_after_a_restart(spark, scratch):
    landing = f"{scratch}/sensor_lines.parquet"
    for first in (0, 100):
        land_lines(spark, landing, first)
        source = lines.lines_stream(spark, scratch)
        run_available(lines.line_job(source, lines.READINGS_ROUTES, f"{scratch}/a", f"{scratch}/a-checkpoint"))
        run_available(*lines.rolling_line_job(source, lines.stream_rolling_max, f"{scratch}/b", f"{scratch}/b-checkpoint"))
    good, bad = [0, 2, 4, 100, 102, 104], [1, 3, 5, 101, 103, 105]
    tables = [read_batch_table(spark, f"{scratch}/a/{k}") for k in ("readings", "quarantine")]
    tables += [spark.read.parquet(f"{scratch}/b/{k}") for k in ("readings", "quarantine")]
    assert [sorted(r.line_id for r in t.collect()) for t in tables] == [good, bad, good, bad]


def test_record_jobs_take_any_source_and_sink(spark, scratch):
    def land(first):
        rows = [(None, bytearray(v.encode()), "sensor", 0, first + i, None, 0) for i, v in enumerate(LINES)]
        spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def to_files(records):
        return append_to_files(records, f"{scratch}/published", f"{scratch}/published-checkpoint")

    for first in (0, 10):
        land(first)
        source = table_stream(spark, f"{scratch}/landing", MESSAGES_SCHEMA)
        run_available(
            broker.publish_job(source, broker.reformatted_records, to_files),
            broker.record_job(source, {"readings": lambda p: p.filter("valid")}, f"{scratch}/out", f"{scratch}/checkpoint"),
            *broker.sensor_state_job(source, f"{scratch}/state", f"{scratch}/state-checkpoint"),
        )
    published = spark.read.parquet(f"{scratch}/published")
    assert sorted(r.offset for r in published.collect()) == [0, 2, 4, 10, 12, 14]
    assert {r.topic for r in published.collect()} == {broker.SINK_TOPIC}
    assert read_batch_table(spark, f"{scratch}/out/readings").count() == 6
    assert read_batch_table(spark, f"{scratch}/out/quarantine").count() == 6


@pytest.fixture()
def all_partitions(spark):
    """Keep small shuffle partitions apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_hot_key_is_spread_over_tasks(spark, all_partitions):
    rows = spark.range(200_000).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("id")
    )
    counted = rolling_count(rows, bucket_rows=5_000)
    assert counted.agg(F.max("cnt"), F.sum((F.col("id") == "hot").cast("int"))).first()[:] == (100_000, 100_000)
    largest = counted.where("id = 'hot'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 50_000


def test_sums_do_not_depend_on_a_keys_size(spark):
    few = [(i, "a", 1, 0.1 * i) for i in range(40)]
    many = few + [(i, "a", 1, 0.7) for i in range(40, 200)]
    first, second = (
        {r.seq: r.temperature for r in rolling_sum(spark.createDataFrame(rows, READINGS_SCHEMA), bucket_rows=16).collect()}
        for rows in (few, many)
    )
    assert all(second[i] == first[i] for i in first)


def test_strict_parsing_checks_every_line_first(spark):
    def frame(texts):
        return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")

    for action in (lambda d: d.limit(1).collect(), lambda d: d.count()):
        with pytest.raises(Exception, match="line_id=1"):
            action(lines.parse_strict(frame(LINES)))
    assert [r.id for r in lines.parse_strict(frame([LINES[0], LINES[2]])).collect()] == ["probe_1", "probe_2"]


def test_shortest_decimals(spark):
    numbers = [8.41e21, 2e-3, 1e-4, 1e7, -0.0, 1.5e-300, 5e-324, 1.7976931348623157e308, float("nan"), 12.5, -3e22, 1 / 3e9, None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "n double").select(shortest_decimal(F.col("n"))).collect()]
    assert got[:8] == ["8.41E21", "0.002", "1.0E-4", "1.0E7", "-0.0", "1.5E-300", "4.9E-324", "1.7976931348623157E308"]
    assert got[8:] == ["NaN", "12.5", "-3.0E22", repr(1 / 3e9).replace("e", "E"), None]


def test_text_file_names_are_kept(spark, scratch):
    again = f"{scratch}{scratch}"
    os.makedirs(again)
    for name in (f"{scratch}/with space+100%.txt", f"{again}/b.txt"):
        with open(name, "w") as file:
            file.write("x\n")
    got = {r.file_name for r in read_text_folder(spark, scratch).collect()}
    assert got == {"/with space+100%.txt", f"{scratch}/b.txt"}


def test_routing_an_empty_table(spark, scratch):
    spark.createDataFrame([], READINGS_SCHEMA).write.parquet(f"{scratch}/sensor_readings.parquet")
    assert readings.split_by_threshold_query(spark, scratch).count() == 0


def test_seq_ranges_start_at_the_smallest(spark, scratch):
    path = f"{scratch}/t.parquet"
    spark.createDataFrame([(i, "a", 1, 1.0) for i in range(-5, 5)], READINGS_SCHEMA).write.parquet(path)
    run_available(append_to_files(seq_range_stream(spark, path), f"{scratch}/out", f"{scratch}/checkpoint"))
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(-5, 5))


def test_daily_history_and_text_files_resume(spark, scratch):
    day = 86_400
    bodies = [(b"a,1,5.0", 10), (b"a,1,NaN", 20), (b"a,2,1.5", day), (b"b,1,-2.0", day - 1), (b"a,x,1", 5), (None, 5), (b"a,3,2.5", day + 9)]

    def run(part, first):
        rows = [(None, v and bytearray(v), "sensor", 0, first + i, t) for i, (v, t) in enumerate(part)]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, s bigint")
        frame = frame.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), F.lit(0).alias("timestampType"))
        frame.union(frame.limit(1)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        source = table_stream(spark, f"{scratch}/landing", MESSAGES_SCHEMA)
        run_available(
            *broker.daily_temperatures_job(source, f"{scratch}/days", f"{scratch}/days-checkpoint", dedupe=True),
            *broker.reformat_files_job(source, f"{scratch}/text", f"{scratch}/text-checkpoint", dedupe=True),
        )

    run(bodies[:3], 0)
    run(bodies[3:], 3)
    days = read_upserted(spark, f"{scratch}/days/days", ["id", "day"]).collect()
    got = {(r.id, str(r.day)): (r.readings, r.lowest, str(r["mean"]), str(r.highest)) for r in days}
    assert got == {
        ("a", "1970-01-01"): (2, 5.0, "nan", "nan"),
        ("a", "1970-01-02"): (2, 1.5, "2.0", "2.5"),
        ("b", "1970-01-01"): (1, -2.0, "-2.0", "-2.0"),
    }
    lines_written = [r.value for r in spark.read.text(f"{scratch}/text/text").collect()]
    assert len(lines_written) == 5 and "SensorReading{id='b', timestamp=1, temperature=-2.0}" in lines_written
    assert spark.read.parquet(f"{scratch}/text/quarantine").count() == 2
