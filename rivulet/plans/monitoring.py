"""Jobs that watch the message topics: retries without an original, and sensors that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators.outages import active_periods, outages
from rivulet.plans.broker import PARSED_BODIES_SQL, SOURCE_TOPIC, consumed, messages_stream, parsed_records
from rivulet.plans.common import spread
from rivulet.sinks.tables import append_to_files, batch_outputs_writer, read_batch_table, read_upserted, upsert_writer
from rivulet.streaming.run import new_run_folder, run_available

RETRY_TOPIC = "sensor-retry"
#: Two records with these in common hold the same reading: NaN equals NaN, and -0.0 equals 0.0.
READING = ["id", "timestamp", "temperature"]

# -- retried readings ------------------------------------------------------------------------------

_RETRIES = PARSED_BODIES_SQL.replace("topic = 'sensor'", "topic = 'sensor-retry'")
KAFKA_MATCH_RETRIES_SQL = f"""
SELECT r."partition", r."offset", r.id, r."timestamp", r.temperature, CAST(coalesce(originals, 0) AS BIGINT) AS originals
FROM {_RETRIES} AS r LEFT JOIN (
  SELECT id, "timestamp", temperature + 0.0 AS same, count(*) AS originals
  FROM {PARSED_BODIES_SQL} WHERE valid GROUP BY ALL) AS o
  ON o.id = r.id AND o."timestamp" = r."timestamp" AND same = r.temperature + 0.0
WHERE r.valid
"""


def match_retries_job(
    records: DataFrame, out_path: str, checkpoint: str, dedupe: bool = False
) -> list[DataStreamWriter]:
    """Writers of what :func:`retried_readings` reads: retries, and how often the main topic held each reading.

    ``records`` is a stream of both topics in the broker's source schema.  Records that do not parse go to a quarantine.
    State is one count for each different reading of the main topic, kept for good, since a retry
    may come any time.  Started again with the same paths, the writers go on where they stopped.
    """
    both = consumed(records, [SOURCE_TOPIC, RETRY_TOPIC], dedupe)
    originals = parsed_records(consumed(records, SOURCE_TOPIC, dedupe)).where("valid").groupBy(*READING)
    counts = (
        originals.agg(F.count(F.lit(1)).alias("originals"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/originals")
        .foreachBatch(upsert_writer(f"{out_path}/originals"))
    )
    retried = (F.col("topic") == RETRY_TOPIC) & F.col("valid")
    outputs = {
        "retries": (f"{out_path}/retries", lambda p: p.where(retried).select("partition", "offset", *READING)),
        "quarantine": (
            f"{out_path}/quarantine",
            lambda p: p.where("NOT valid").select("topic", "partition", "offset", F.col("raw").alias("value")),
        ),
    }
    write = batch_outputs_writer(outputs, prepare=lambda batch: parsed_records(spread(batch), keep=[F.col("topic")]))
    return [counts, both.writeStream.option("checkpointLocation", f"{checkpoint}/retries").foreachBatch(write)]


def retried_readings(spark: SparkSession, out_path: str) -> DataFrame:
    """``partition, offset, id, timestamp, temperature, originals`` of every retried reading so far.

    Those with 0 ``originals`` would be missed by a reader of the main topic alone.  An original that arrives after its
    retry corrects the number, so read the report anew rather than keeping it.
    """
    originals = read_upserted(spark, f"{out_path}/originals", READING)
    retries = read_batch_table(spark, f"{out_path}/retries")
    return retries.join(originals, READING, "left").select(
        "partition", "offset", *READING, F.coalesce("originals", F.lit(0)).alias("originals")
    )


def kafka_match_retries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of the retry topic with the number of times that topic 'sensor' holds it."""
    run = new_run_folder(spark, "kafka_match_retries")
    run_available(*match_retries_job(messages_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", dedupe=True))
    return retried_readings(spark, f"{run}/out")


# -- silent sensors --------------------------------------------------------------------------------

#: Seconds without a record after which a sensor counts as silent.
SILENCE = 24 * 3600

KAFKA_SENSOR_OUTAGES_SQL = f"""
WITH records AS (SELECT DISTINCT "partition", "offset", "timestamp" AS seen FROM sensor_messages WHERE topic = 'sensor'),
steps AS (
  SELECT id, seen AS silent_from, lead(seen) OVER (PARTITION BY id ORDER BY seen) AS silent_to
  FROM {PARSED_BODIES_SQL} JOIN records USING ("partition", "offset") WHERE valid)
SELECT * FROM steps
WHERE epoch_us(coalesce(silent_to, (SELECT max(seen) FROM records))) - epoch_us(silent_from) > {SILENCE * 1_000_000}
"""


def outages_job(
    records: DataFrame, out_path: str, checkpoint: str, limit_seconds: int = SILENCE, dedupe: bool = False
) -> list[DataStreamWriter]:
    """Writers of the periods in which each sensor sent records, for :func:`sensor_outages`, and of a quarantine.

    State is one row for each sensor and period of ``limit_seconds``.  Started again with the same paths, the
    writers go on where they stopped.
    """
    parsed = parsed_records(consumed(records, dedupe=dedupe), keep=[F.col("timestamp").alias("time")])
    # Records that do not parse belong to no sensor, but show how far the topic has come.
    periods = active_periods(parsed.select(F.when(F.col("valid"), F.col("id")).alias("id"), "time"), limit_seconds)
    upserts = (
        periods.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/periods")
        .foreachBatch(upsert_writer(f"{out_path}/periods"))
    )
    bad = parsed.where("NOT valid").select("partition", "offset", F.col("raw").alias("value"))
    return [upserts, append_to_files(bad, f"{out_path}/quarantine", f"{checkpoint}/quarantine")]


def sensor_outages(spark: SparkSession, out_path: str, limit_seconds: int = SILENCE) -> DataFrame:
    """``id, silent_from, silent_to`` of every outage so far, those that last included; late records correct them."""
    return outages(read_upserted(spark, f"{out_path}/periods", ["id", "period"]), limit_seconds)


def kafka_sensor_outages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of more than a day in which a sensor sent nothing to topic 'sensor'."""
    run = new_run_folder(spark, "kafka_sensor_outages")
    run_available(*outages_job(messages_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", dedupe=True))
    return sensor_outages(spark, f"{run}/out")
