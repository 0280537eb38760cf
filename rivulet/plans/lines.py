"""Jobs over raw reading lines (``id,timestamp,temperature`` text): parse, route, merge, fold.

Streaming jobs read landed files through a file stream.  Stateless jobs
write all their outputs from one ``foreachBatch`` call over a persisted
micro-batch (one read of the input); every output of batch ``n`` goes to a
``batch=n`` folder, so a replayed batch overwrites itself and each line lands
once.  Rolling jobs keep per-sensor state in the checkpoint and run the
quarantine of unparsable lines as a second query over the same folder.
Within a micro-batch, rows are taken in landing order: file landing time,
file name, line number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.readings import temperature_tag
from rivulet.functions.text import split_fields, starts_with, utf16_length
from rivulet.operators.lifecycle import TaskIndexer, map_with_lifecycle
from rivulet.operators.routing import check_same_schema, side_output, tag_by_threshold, union_all, warnings_and_normals
from rivulet.operators.text import line_fields, lines_with_prefix
from rivulet.plans.common import (
    LANDING_ORDER,
    LINES_SCHEMA,
    parse_lines,
    quarantined_lines,
    readings_from_lines,
    spread,
    table,
    table_as_stream,
)
from rivulet.sinks.tables import append_to_files, batch_outputs_writer, read_batch_table
from rivulet.streaming.rolling import stream_rolling_max, stream_rolling_reduce
from rivulet.streaming.run import new_run_folder, run_available

# -- SQL statements of the parse rule -------------------------------------------------

_FIELDS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ','), ',') END"
)
_T3 = r"regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DOUBLE_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
#: Every line of sensor_lines with its parsed fields and a validity flag.
PARSED_LINES_SQL = f"""(
SELECT line_id, file_name, line_no, line, file_modified, id, "timestamp", temperature,
       id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AS valid
FROM (
  SELECT *, f[1] AS id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS "timestamp",
         CASE WHEN regexp_full_match({_T3}, '{_DOUBLE_RE}') THEN TRY_CAST({_T3} AS DOUBLE) END AS temperature
  FROM (SELECT *, {_FIELDS} AS f FROM sensor_lines)))"""
_VALID = f"(SELECT * FROM {PARSED_LINES_SQL} WHERE valid)"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_lines")


def lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_as_stream(spark, data_dir, "sensor_lines", LINES_SCHEMA)


# -- batch ---------------------------------------------------------------------------

PARSE_READINGS_SQL = f'SELECT line_id, id, "timestamp", temperature, valid FROM {PARSED_LINES_SQL}'


def parse_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line parsed into a reading, nulls for fields that do not parse, and a validity flag."""
    return parse_lines(lines(spark, data_dir))


def parse_strict(lines_df: DataFrame) -> DataFrame:
    """Readings of every line, or an error naming the first line that does not parse.

    All lines are checked before any reading comes out, so even a job that
    takes a single row fails, and nothing is written.
    """
    parsed = parse_lines(lines_df)
    bad = parsed.filter("NOT valid").agg(F.min("line_id")).scalar()
    error = F.raise_error(F.concat(F.lit("reading line does not parse: line_id="), bad.cast("string")))
    return parsed.filter(F.when(bad.isNull(), F.lit(True)).otherwise(error)).drop("valid")


def parse_readings_strict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line, or fail naming a line that does not parse."""
    return parse_strict(lines(spark, data_dir))


FLATMAP_FIELDS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field
FROM (SELECT line_id, {_FIELDS} AS f FROM sensor_lines)
"""


def flatmap_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated field of every line, with its position."""
    return line_fields(lines(spark, data_dir))


FILTER_PREFIX_SQL = "SELECT line_id, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')"


def filter_prefix_query(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Lines starting with ``prefix`` (case-sensitive)."""
    return lines_with_prefix(lines(spark, data_dir), prefix).select("line_id", "line")


# -- one read, three outputs ---------------------------------------------------------

BASE_TRANSFORMS_SQL = f"""
SELECT line_id, 'map' AS label, 0 AS idx,
       CAST(length(regexp_replace(line, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g')) AS VARCHAR) AS value
FROM sensor_lines
UNION ALL
SELECT line_id, 'flatmap', CAST(generate_subscripts(f, 1) - 1 AS INTEGER), unnest(f)
FROM (SELECT line_id, {_FIELDS} AS f FROM sensor_lines)
UNION ALL
SELECT line_id, 'filter', 0, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')
"""


def base_transforms(lines_df: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """``line_id, label, idx, value`` for the map, flat-map and filter outputs of each line.

    All three come from one generator over one read: each line expands to
    its length, its fields and (if it matches) itself.
    """
    line = F.col("line")
    length = utf16_length(line).cast("string")
    mapped = F.array(F.struct(F.lit("map").alias("label"), F.lit(0).alias("idx"), length.alias("value")))
    fields = F.transform(
        split_fields(line), lambda v, i: F.struct(F.lit("flatmap").alias("label"), i.alias("idx"), v.alias("value"))
    )
    kept = F.when(
        starts_with(line, prefix),
        F.array(F.struct(F.lit("filter").alias("label"), F.lit(0).alias("idx"), line.alias("value"))),
    ).otherwise(F.array().cast("array<struct<label:string,idx:int,value:string>>"))
    return lines_df.select("line_id", F.explode(F.concat(mapped, fields, kept)).alias("o")).select(
        "line_id", "o.label", F.col("o.idx").cast("int").alias("idx"), "o.value"
    )


def base_transforms_job(lines_stream_df: DataFrame, out_path: str, checkpoint: str):
    """A writer of the three outputs, each row also printed as ``'<label>> <value>'``, by label."""
    out = base_transforms(lines_stream_df).withColumn("text", F.concat(F.col("label"), F.lit("> "), F.col("value")))
    return (
        out.writeStream.format("parquet")
        .partitionBy("label")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )


def base_transforms_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-output job over landed lines and return what it wrote."""
    run = new_run_folder(spark, "base_transforms_job")
    run_available(base_transforms_job(lines_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("line_id", "label", "idx", "value")


# -- stateless streaming jobs with quarantine --------------------------------------------

Route = Callable[[DataFrame], DataFrame]


def _parsed(batch: DataFrame) -> DataFrame:
    """Each line of a micro-batch with its parsed fields (computed once per batch)."""
    return parse_lines(spread(batch), keep=("line_id", "line"))


def _good(parsed: DataFrame) -> DataFrame:
    return parsed.filter("valid").drop("valid", "line")


def _quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("line_id", "line")


def line_job(lines_stream_df: DataFrame, routes: dict[str, Route], out_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer of every route, plus ``quarantine``, to a table of its own below ``out_path``.

    Each micro-batch is read and parsed once; the routes take the parsed
    lines.  Started again with the same paths, it goes on where it stopped.
    """
    outputs = {k: (f"{out_path}/{k}", r) for k, r in {**routes, "quarantine": _quarantine}.items()}
    return lines_stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_outputs_writer(outputs, prepare=_parsed)
    )


def run_line_job(
    spark: SparkSession, lines_stream_df: DataFrame, name: str, routes: dict[str, Route]
) -> dict[str, str]:
    """Run :func:`line_job` in a fresh folder over what has landed; returns the folder of each output."""
    run = new_run_folder(spark, name)
    run_available(line_job(lines_stream_df, routes, f"{run}/out", f"{run}/checkpoint"))
    return {k: f"{run}/out/{k}" for k in (*routes, "quarantine")}


#: Routes of the ingest job: the readings of the lines that parse.
READINGS_ROUTES: dict[str, Route] = {"readings": _good}


STREAM_PARSE_READINGS_SQL = f'SELECT line_id, id, "timestamp", temperature FROM {_VALID}'


def stream_parse_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines into a readings table and a quarantine, exactly once; returns the readings."""
    out = run_line_job(spark, lines_stream(spark, data_dir), "stream_parse_readings", READINGS_ROUTES)
    return read_batch_table(spark, out["readings"])


def _side_outputs(batch: DataFrame) -> DataFrame:
    good = _good(batch)
    tag = temperature_tag(F.col("temperature"))
    return good.select(
        "line_id", F.explode(F.array(F.lit("all"), tag)).alias("output"), "id", "timestamp", "temperature"
    )


SPLIT_SIDE_OUTPUTS_SQL = f"""
SELECT line_id, 'all' AS output, id, "timestamp", temperature FROM {_VALID}
UNION ALL
SELECT line_id, CASE WHEN temperature < 30 THEN 'low' ELSE 'high' END, id, "timestamp", temperature FROM {_VALID}
"""


def split_side_outputs_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed line to 'all' and to 'low' or 'high'; written as separate labelled outputs."""
    routes: dict[str, Route] = {
        label: (lambda b, label=label: _side_outputs(b).filter(F.col("output") == F.lit(label)))
        for label in ("all", "low", "high")
    }
    out = run_line_job(spark, lines_stream(spark, data_dir), "split_side_outputs_job", routes)
    return union_all(*[read_batch_table(spark, out[k]) for k in ("all", "low", "high")])


CONNECT_WARNINGS_SQL = f"""
SELECT line_id, id, temperature, 'high temp warning' AS status FROM {_VALID}
WHERE temperature >= 30 OR isnan(temperature)
UNION ALL
SELECT line_id, id, NULL::DOUBLE, 'normal' FROM {_VALID} WHERE temperature < 30
"""


def _warnings(batch: DataFrame) -> DataFrame:
    tagged = tag_by_threshold(_good(batch))
    return warnings_and_normals(side_output(tagged, "high"), side_output(tagged, "low"), keep=("line_id",))


def connect_warnings_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as warnings and low ones as 'normal', merged; bad lines quarantined."""
    out = run_line_job(spark, lines_stream(spark, data_dir), "connect_warnings_job", {"merged": _warnings})
    return read_batch_table(spark, out["merged"])


UNION_LOW_HIGH_SQL = f'SELECT line_id, id, "timestamp", temperature FROM {_VALID}'


def _low_high_union(batch: DataFrame) -> DataFrame:
    tagged = tag_by_threshold(_good(batch))
    cols = ["line_id", "id", "timestamp", "temperature"]
    low = side_output(tagged, "low").select(*cols)
    high = side_output(tagged, "high").select(*cols)
    check_same_schema(low, high)
    return union_all(low, high)


def union_low_high_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split parsed readings at 30 into low and high, then merge them back into one stream."""
    out = run_line_job(spark, lines_stream(spark, data_dir), "union_low_high_job", {"merged": _low_high_union})
    return read_batch_table(spark, out["merged"])


def rich_function_job_query(spark: SparkSession, data_dir: str, num_tasks: int = 4) -> DataFrame:
    """Parsed readings mapped to ``(line_id, id, task)`` on ``num_tasks`` tasks with setup and teardown."""

    def mapped(batch: DataFrame) -> DataFrame:
        return map_with_lifecycle(
            _good(batch).select("line_id", "id"),
            lambda: TaskIndexer(["line_id", "id"]),
            "line_id bigint, id string, task int",
            num_tasks=num_tasks,
        )

    out = run_line_job(spark, lines_stream(spark, data_dir), "rich_function_job", {"mapped": mapped})
    return read_batch_table(spark, out["mapped"])


STREAM_FILE_LINES_SQL = "SELECT line_id, file_name, line_no, line FROM sensor_lines"


def stream_file_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line, unchanged, as it arrives."""
    run = new_run_folder(spark, "stream_file_lines")
    stream = lines_stream(spark, data_dir).select("line_id", "file_name", "line_no", "line")
    run_available(append_to_files(stream, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


# -- rolling streaming jobs ------------------------------------------------------------------

_LANDING = "PARTITION BY id ORDER BY file_modified, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
STREAM_ROLLING_MAX_JOB_SQL = f"""
SELECT line_id, id, first_value("timestamp") OVER ({_LANDING}) AS "timestamp",
       max(temperature) OVER ({_LANDING}) AS temperature
FROM {_VALID}
"""
STREAM_ROLLING_REDUCE_JOB_SQL = f"""
SELECT line_id, id, "timestamp", max(temperature) OVER ({_LANDING}) AS temperature FROM {_VALID}
"""


def rolling_line_job(lines_stream_df: DataFrame, rolling, out_path: str, checkpoint: str) -> list[DataStreamWriter]:
    """Writers of a rolling aggregate over the lines that parse, and of the others to a quarantine.

    They write below ``out_path``.  Started again with the same paths, they go on where they stopped.
    """
    good = readings_from_lines(lines_stream_df, keep=("line_id", *LANDING_ORDER))
    outputs = {
        "readings": rolling(good, order_by=LANDING_ORDER, row_id="line_id"),
        "quarantine": quarantined_lines(lines_stream_df, keep=("line_id",)),
    }
    return [append_to_files(df, f"{out_path}/{k}", f"{checkpoint}/{k}") for k, df in outputs.items()]


def _rolling_job(spark: SparkSession, data_dir: str, name: str, rolling) -> DataFrame:
    run = new_run_folder(spark, name)
    run_available(*rolling_line_job(lines_stream(spark, data_dir), rolling, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out/readings")


def stream_rolling_max_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each parsed line, its sensor's highest temperature so far with the first timestamp."""
    return _rolling_job(spark, data_dir, "stream_rolling_max_job", stream_rolling_max)


def stream_rolling_reduce_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each parsed line, its own timestamp and its sensor's highest temperature so far."""
    return _rolling_job(spark, data_dir, "stream_rolling_reduce_job", stream_rolling_reduce)
