import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fixtures import READINGS_SCHEMA, sensor_rows
from rivulet.operators.routing import low_and_high, map_sides, side_output, tag_by_threshold, union_all, warnings_and_normals


def test_split_sample(spark):
    tagged = tag_by_threshold(spark.createDataFrame(sensor_rows(), READINGS_SCHEMA))
    assert side_output(tagged, "low").count() == 3
    assert side_output(tagged, "high").count() == 4
    assert tagged.count() == 7
    merged = union_all(side_output(tagged, "low"), side_output(tagged, "high"))
    assert sorted(r.seq for r in merged.collect()) == list(range(1, 8))


def test_union_refuses_different_schemas(spark):
    a = spark.createDataFrame([(1, 2.0)], "seq bigint, t double")
    b = spark.createDataFrame([(1, 2)], "seq bigint, t int")
    c = spark.createDataFrame([(2.0, 1)], "t double, seq bigint")
    with pytest.raises(ValueError):
        union_all(a, b)
    with pytest.raises(ValueError):
        union_all(a, c)
    assert union_all(a, a, a).count() == 3


def test_co_map_sample(spark):
    rows = sensor_rows() + [(9, "sensor_x", 1, None), (10, "sensor_y", 2, math.nan)]
    tagged = tag_by_threshold(spark.createDataFrame(rows, READINGS_SCHEMA))
    out = warnings_and_normals(side_output(tagged, "high"), side_output(tagged, "low"))
    got = {r.seq: (r.id, r.temperature, r.status) for r in out.collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 10}
    assert got[2] == ("probe_2", 31.25, "high temp warning")
    assert got[1] == ("probe_21", None, "normal")
    assert got[3] == got[4] == ("probe_21", None, "normal")
    assert math.isnan(got[10][1])
    assert out.columns == ["seq", "id", "temperature", "status"]


def test_threshold_parameter(spark, scratch):
    from rivulet.plans.readings import split_by_threshold

    df = spark.createDataFrame([(1, "a", 1, 10.0), (2, "a", 2, 20.0), (3, "a", 3, None)], READINGS_SCHEMA)
    split_by_threshold(df, f"{scratch}/out", threshold=15.0)
    back = {r.seq: r.tag for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert back == {1: "low", 2: "high", 3: None}
    assert spark.read.parquet(f"{scratch}/out/tag=low").count() == 1


def test_sides_filter_in_the_scan_and_keep_nan(spark, scratch):
    # The statistics of this file's row groups leave out NaN, so that the first seems to hold low readings only.
    temperatures = [10.0, math.nan, 40.0, 30.0, None, 29.9]
    pq.write_table(pa.table({"seq": range(6), "temperature": temperatures}), f"{scratch}/r.parquet", row_group_size=2)
    low, high = low_and_high(spark.read.parquet(f"{scratch}/r.parquet"))
    assert sorted(r.seq for r in low.collect()) == [0, 5]
    assert sorted(r.seq for r in high.collect()) == [1, 2, 3]
    assert "LessThan(temperature,30.0)" in low._jdf.queryExecution().toString()


def test_sides_of_one_table_are_mapped_in_one_scan(spark, scratch):
    rows = [(1, "a", 1, 10.0), (2, None, 2, 30.0), (3, "a", None, math.nan), (4, "b", 4, None), (4, "b", 4, 29.0)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{scratch}/r")
    tagged = tag_by_threshold(spark.read.parquet(f"{scratch}/r"))
    both = {"seq": F.col("seq"), "id": F.col("id")}
    out = map_sides(tagged, {"high": both | {"t": F.col("temperature")}, "low": both | {"n": F.lit(1)}})
    assert out.columns == ["seq", "id", "t", "n"]
    assert sorted(map(str, map(tuple, out.collect()))) == [
        "(1, 'a', None, 1)", "(2, None, 30.0, None)", "(3, 'a', nan, None)", "(4, 'b', None, 1)",
    ]
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert map_sides(tagged.limit(0), {"low": both}).count() == 0
