"""Ingest jobs over landed reading lines: recovery of glued records, and counters reported while a job runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.glued import glued_readings
from rivulet.functions.text import split_fields
from rivulet.operators.flatmap import flat_map
from rivulet.plans.common import parse_lines, spread
from rivulet.plans.lines import PARSED_LINES_SQL, lines_stream
from rivulet.sinks.tables import batch_outputs_writer, read_batch_table, write_batch_outputs
from rivulet.streaming.run import new_run_folder, run_available

# -- lines in which newlines were lost -----------------------------------------------------

_RECORD = "pos int, id string, timestamp bigint, temperature double"


def _parsed(batch: DataFrame) -> DataFrame:
    parsed = parse_lines(spread(batch), keep=("line_id", "line"))
    # A line that parses is held as its reading only.
    return parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))


def recovered_lines(parsed: DataFrame) -> DataFrame:
    """``line_id, pos, id, timestamp, temperature, line``: every reading glued into a line with others.

    A line that no reading can be recovered from has one row, with its text in ``line``, which is null elsewhere.
    """
    others = parsed.where("NOT valid").select("line_id", "line")
    found = flat_map(others, glued_readings, _RECORD, "line", outer=True)
    return found.select("line_id", "pos", "id", "timestamp", "temperature", F.when(F.isnull("pos"), F.col("line")).alias("line"))


def recovered_readings(parsed: DataFrame, recovered: DataFrame) -> DataFrame:
    """``line_id, pos, id, timestamp, temperature``: the readings of plain lines, and all those glued into one line."""
    plain = parsed.where("valid").select("line_id", F.lit(0).alias("pos"), "id", "timestamp", "temperature")
    return plain.unionByName(recovered.where("pos IS NOT NULL").drop("line"))


def unreadable_lines(recovered: DataFrame) -> DataFrame:
    """``line_id, line`` of the lines that no reading can be recovered from."""
    return recovered.where("pos IS NULL").select("line_id", "line")


def recovery_job(lines: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer of every reading to ``readings`` and of unreadable lines to ``quarantine``, both below ``out_path``.

    Each micro-batch is read and parsed once, and each line that doesn't parse is searched for readings once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch).persist()
        # The quarantine comes first: it passes over the parsed lines once and so fills the cache.  The readings need
        # two passes at the same time, each of which would parse the lines if they weren't kept yet.
        tables = {
            "quarantine": (f"{out_path}/quarantine", unreadable_lines),
            "readings": (f"{out_path}/readings", lambda recovered: recovered_readings(parsed, recovered)),
        }
        try:
            batch_outputs_writer(tables, prepare=recovered_lines)(parsed, batch_id)
        finally:
            parsed.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def recover_glued_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings of the landed lines, those of lines that hold hundreds of records included."""
    run = new_run_folder(spark, "recover_glued_readings")
    run_available(recovery_job(lines_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint"))
    return read_batch_table(spark, f"{run}/out/readings")


# -- counters --------------------------------------------------------------------------------

#: What becomes of a line: parsed, or quarantined for the first fault that applies.
OUTCOMES = ("parsed", "few_fields", "bad_timestamp", "bad_temperature")
Report = Callable[[int, Mapping[str, int]], None]

INGEST_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE valid) AS parsed,
       count(*) FILTER (WHERE fields < 3) AS few_fields,
       count(*) FILTER (WHERE fields >= 3 AND "timestamp" IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE fields >= 3 AND "timestamp" IS NOT NULL AND temperature IS NULL) AS bad_temperature
FROM (SELECT *, CASE WHEN line = '' THEN 1 WHEN rtrim(line, ',') = '' THEN 0
                     ELSE len(string_split(rtrim(line, ','), ',')) END AS fields FROM {PARSED_LINES_SQL})
GROUP BY file_name
"""


def log_counts(batch_id: int, counts: Mapping[str, int]) -> None:
    """Reports a micro-batch's counts to this module's logger."""
    logging.getLogger(__name__).info("micro-batch %d: %s", batch_id, ", ".join(f"{n} {k}" for k, n in counts.items()))


def _outcome() -> Column:
    few = F.size(split_fields(F.col("line"))) < 3
    return F.when(F.col("valid"), "parsed").when(few, "few_fields").when(F.isnull("timestamp"), "bad_timestamp").otherwise("bad_temperature")


def _of_each_outcome() -> list[Column]:
    return [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]


def counted_ingest_job(lines: DataFrame, out_path: str, checkpoint: str, report: Report = log_counts) -> DataStreamWriter:
    """A writer of ``readings``, of ``quarantine`` with the reason, and of ``counts`` per file, all below ``out_path``.

    After each micro-batch, ``report`` gets its number and how many of its lines had each of :data:`OUTCOMES`.
    They are counted as the lines pass by on their way to the tables, without another scan.
    """
    outputs = {
        "readings": lambda b: b.where("outcome = 'parsed'").select("line_id", "id", "timestamp", "temperature"),
        "quarantine": lambda b: b.where("outcome <> 'parsed'").select("line_id", "line", F.col("outcome").alias("reason")),
        "counts": lambda b: b.groupBy("file_name").agg(F.count("*").alias("lines"), *_of_each_outcome()),
    }
    tables = {k: (f"{out_path}/{k}", route) for k, route in outputs.items()}

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        parsed = parse_lines(spread(batch), keep=("line_id", "file_name", "line")).withColumn("outcome", _outcome())
        write_batch_outputs(parsed.observe(seen, *_of_each_outcome()), batch_id, tables)
        report(batch_id, seen.get)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def file_report(spark: SparkSession, out_path: str) -> DataFrame:
    """``file_name, lines`` and the number of lines with each outcome, over all micro-batches so far."""
    counts = read_batch_table(spark, f"{out_path}/counts")
    return counts.groupBy("file_name").agg(*(F.sum(c).alias(c) for c in ("lines", *OUTCOMES)))


def ingest_file_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each landed file were parsed, and how many quarantined for which reason."""
    run = new_run_folder(spark, "ingest_file_report")
    run_available(counted_ingest_job(lines_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint"))
    return file_report(spark, f"{run}/out")
