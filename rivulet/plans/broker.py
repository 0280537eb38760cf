"""Jobs over message-broker records: consume topic ``sensor``, parse, alert, aggregate, republish.

The jobs take records in Kafka's source schema.  Run against a broker they
read ``format("kafka")`` (see :mod:`rivulet.sources.broker`) and publish with
:mod:`rivulet.sinks.broker`; the ``*_query`` functions here run the same
transformations over a landed dump of records (the ``sensor_messages``
table) and write to file sinks, since no broker is reachable.  A dump can
hold the same ``(topic, partition, offset)`` twice, so records are
de-duplicated on those columns first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.readings import parse_reading, render_reading
from rivulet.operators.keyed import latest_max_and_count
from rivulet.operators.offsets import offset_audit
from rivulet.operators.routing import side_output, tag_by_threshold, union_all, warnings_and_normals
from rivulet.plans import common
from rivulet.plans.lines import PARSED_LINES_SQL
from rivulet.plans.common import MESSAGES_SCHEMA, readings_from_lines, spread, table, table_as_stream
from rivulet.sinks.broker import broker_records
from rivulet.sinks.journal import journal_writer, read_journal
from rivulet.sinks.tables import append_to_files, batch_outputs_writer, read_batch_table, read_upserted, upsert_writer
from rivulet.sources.broker import record_bodies, record_lines, topic_records
from rivulet.streaming.run import new_run_folder, run_available

SOURCE_TOPIC = "sensor"
SINK_TOPIC = "sinktest"

#: Distinct records of topic 'sensor' with the body decoded strictly (null when invalid UTF-8).
_BODIES = r"""(
  SELECT DISTINCT "partition", "offset", value,
         regexp_replace(try(decode(value)), '\n$', '') AS line
  FROM sensor_messages WHERE topic = 'sensor')"""


#: The same records with the parse rule of reading lines applied to each body.
PARSED_BODIES_SQL = PARSED_LINES_SQL.replace("FROM sensor_lines", f"FROM {_BODIES}").replace(
    "SELECT line_id, file_name, line_no, line, file_modified, id,", 'SELECT "partition", "offset", id,'
)


def messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed dump of broker records, read as a stream in few, large micro-batches."""
    return table_as_stream(spark, data_dir, "sensor_messages", MESSAGES_SCHEMA, common.BYTES_PER_PLAIN_BATCH)


def consumed(records: DataFrame, topic: str | Sequence[str] = SOURCE_TOPIC, dedupe: bool = True) -> DataFrame:
    """Records of ``topic`` (or of several), one per offset; without ``dedupe``, as a live broker delivers them."""
    return topic_records(records, topic, dedupe=dedupe)


def parsed_records(records: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """``keep`` and ``partition, offset, raw, id, timestamp, temperature, valid`` for each consumed record."""
    bodies = record_bodies(records, keep)
    return bodies.select(*(c for c in bodies.columns if c != "body"), F.inline(F.array(parse_reading(F.col("body")))))


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter("valid").select("partition", "offset", "id", "timestamp", "temperature")


def _readings(records: DataFrame) -> DataFrame:
    return _valid(parsed_records(records))


def _quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("partition", "offset", F.col("raw").alias("value"))


def _parsed_batch(batch: DataFrame) -> DataFrame:
    return parsed_records(spread(batch))


def record_job(
    records: DataFrame, routes: dict, out_path: str, checkpoint: str, dedupe: bool = False
) -> DataStreamWriter:
    """A writer of every route, plus ``quarantine``, to a table of its own below ``out_path``.

    ``records`` is any stream in the broker's source schema.  Each micro-batch
    is parsed once; the routes take the parsed records.  ``dedupe`` keeps one
    record per offset, for overlapping dumps; a live broker needs none.
    Started again with the same paths, the job goes on where it stopped.
    """
    outputs = {k: (f"{out_path}/{k}", r) for k, r in {**routes, "quarantine": _quarantine}.items()}
    return consumed(records, dedupe=dedupe).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_outputs_writer(outputs, prepare=_parsed_batch)
    )


def publish_job(
    records: DataFrame, publish: Callable[[DataFrame], DataFrame], sink: Callable[[DataFrame], DataStreamWriter],
    dedupe: bool = False,
) -> DataStreamWriter:
    """A writer that parses ``records`` and publishes what ``publish`` makes of the readings.

    ``records`` is any stream in the broker's source schema, and ``sink`` turns
    a stream of ``topic, key, value`` rows into a writer: one to a broker
    (:func:`rivulet.sinks.broker.kafka_writer`) or to files.  Records that do not parse are left out.
    """
    return sink(publish(_readings(consumed(records, dedupe=dedupe))))


def _run_routes(spark: SparkSession, records: DataFrame, name: str, routes: dict) -> dict[str, str]:
    """Run :func:`record_job` over a landed dump in a fresh folder; returns the folder of each output."""
    run = new_run_folder(spark, name)
    run_available(record_job(records, routes, f"{run}/out", f"{run}/checkpoint", dedupe=True))
    return {k: f"{run}/out/{k}" for k in (*routes, "quarantine")}


# -- source values ------------------------------------------------------------------------


def kafka_source_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of topic 'sensor' from the earliest offset as a text line with its position."""
    run = new_run_folder(spark, "kafka_source_values")
    out = record_lines(consumed(messages_stream(spark, data_dir)))
    run_available(append_to_files(out, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


# -- parse with quarantine ------------------------------------------------------------------


KAFKA_PARSE_READINGS_SQL = (
    f'SELECT "partition", "offset", id, "timestamp", temperature FROM {PARSED_BODIES_SQL} WHERE valid'
)


def kafka_parse_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of 'sensor' parsed into a readings table; the rest in a quarantine, exactly once."""
    out = _run_routes(spark, messages_stream(spark, data_dir), "kafka_parse_readings", {"readings": _valid})
    return read_batch_table(spark, out["readings"])


# -- reformat and republish ---------------------------------------------------------------


def reformatted(readings: DataFrame, topic: str = SINK_TOPIC) -> DataFrame:
    """``partition, offset, topic, value``: each reading as record-format text for ``topic``."""
    return readings.select("partition", "offset", F.lit(topic).alias("topic"), render_reading().alias("value"))


def reformatted_records(readings: DataFrame) -> DataFrame:
    """``partition, offset, topic, key, value`` of the same, as a broker takes them."""
    return broker_records(reformatted(readings), "value", SINK_TOPIC, keep=("partition", "offset"))


def kafka_reformat_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of 'sensor' parsed and republished as formatted text to topic 'sinktest'.

    The published records (``topic, key, value`` as UTF-8 bytes) are what a
    Kafka sink receives; here they land in a file sink.
    """

    routes = {"published": lambda parsed: reformatted_records(_valid(parsed))}
    out = _run_routes(spark, messages_stream(spark, data_dir), "kafka_reformat_messages", routes)
    pub = read_batch_table(spark, out["published"])
    return pub.select("partition", "offset", "topic", F.col("value").cast("string").alias("value"))


# -- alerts ------------------------------------------------------------------------------------


KAFKA_HIGH_TEMP_ALERTS_SQL = f"""
SELECT "partition", "offset", id, temperature, 'high temp warning' AS status FROM {PARSED_BODIES_SQL}
WHERE valid AND (temperature >= 30 OR isnan(temperature))
UNION ALL
SELECT "partition", "offset", id, NULL::DOUBLE, 'normal' FROM {PARSED_BODIES_SQL} WHERE valid AND temperature < 30
"""


def alerts(readings: DataFrame) -> DataFrame:
    tagged = tag_by_threshold(readings)
    return warnings_and_normals(side_output(tagged, "high"), side_output(tagged, "low"), keep=("partition", "offset"))


def kafka_high_temp_alerts_query(spark: SparkSession, data_dir: str, output_topic: str = "alerts") -> DataFrame:
    """Readings of 'sensor' marked as warnings (30 and up) or normal, published to ``output_topic``."""

    def publish(batch: DataFrame) -> DataFrame:
        a = alerts(_valid(batch))
        text = F.concat_ws(",", "id", F.coalesce(F.col("temperature").cast("string"), F.lit("")), "status")
        keep = ("partition", "offset", "id", "temperature", "status")
        return broker_records(a, text, output_topic, key="id", keep=keep)

    out = _run_routes(spark, messages_stream(spark, data_dir), "kafka_high_temp_alerts", {"published": publish})
    return read_batch_table(spark, out["published"]).select("partition", "offset", "id", "temperature", "status")


STREAM_WARNING_JOURNAL_SQL = f"""
SELECT "partition", "offset", id, "timestamp", temperature FROM {PARSED_BODIES_SQL}
WHERE valid AND (temperature >= 30 OR isnan(temperature))
"""


def warning_journal_job(records: DataFrame, out_path: str, checkpoint: str, dedupe: bool = False) -> DataStreamWriter:
    """A writer that publishes the high readings of a stream of broker records to a journal, each record once.

    Broker sinks may deliver a record again after a failure; the journal publishes a retried micro-batch once.
    """
    high = side_output(tag_by_threshold(_readings(consumed(records, dedupe=dedupe))), "high")
    return journal_writer(high.drop("tag"), out_path, checkpoint)


def stream_warning_journal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings of topic 'sensor', published exactly once through a user-defined sink."""
    run = new_run_folder(spark, "stream_warning_journal")
    run_available(warning_journal_job(messages_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", dedupe=True))
    schema = "partition int, offset bigint, id string, timestamp bigint, temperature double"
    return read_journal(spark, f"{run}/out", schema)


# -- per-sensor state -------------------------------------------------------------------------


KAFKA_MAX_PER_SENSOR_SQL = f"""
SELECT id, max(temperature) AS temperature, CAST(count(*) AS BIGINT) AS readings
FROM {PARSED_BODIES_SQL} WHERE valid GROUP BY id
"""


def sensor_state_job(
    records: DataFrame, out_path: str, checkpoint: str, dedupe: bool = False
) -> list[DataStreamWriter]:
    """Writers of each sensor's highest temperature and number of readings, upserted, and of a quarantine.

    They write below ``out_path``.  Started again with the same paths, they go on where they stopped.
    """
    parsed = parsed_records(consumed(records, dedupe=dedupe))
    good = parsed.filter("valid").select("id", "temperature")
    bad = parsed.filter(~F.col("valid")).select("partition", "offset", F.col("raw").alias("value"))
    state = (
        latest_max_and_count(good)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/state")
        .foreachBatch(upsert_writer(f"{out_path}/state"))
    )
    return [state, append_to_files(bad, f"{out_path}/quarantine", f"{checkpoint}/quarantine")]


def kafka_max_per_sensor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: highest temperature and number of readings, upserted each micro-batch."""
    run = new_run_folder(spark, "kafka_max_per_sensor")
    records = messages_stream(spark, data_dir)
    run_available(*sensor_state_job(records, f"{run}/out", f"{run}/checkpoint", dedupe=True))
    return read_upserted(spark, f"{run}/out/state", "id")


KAFKA_DAILY_TEMPERATURES_SQL = f"""
SELECT id, day, CAST(count(*) AS BIGINT) AS readings, min(temperature) AS lowest,
       CASE WHEN bool_or(isnan(temperature)) OR (max(temperature) = 'inf' AND min(temperature) = '-inf')
            THEN 'nan'::DOUBLE ELSE avg(temperature) END AS mean,
       max(temperature) AS highest
FROM {PARSED_BODIES_SQL} JOIN (
  SELECT DISTINCT "partition", "offset",
         DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS day
  FROM sensor_messages WHERE topic = 'sensor') USING ("partition", "offset")
WHERE valid GROUP BY id, day
"""


def daily_temperatures_job(
    records: DataFrame, out_path: str, checkpoint: str, dedupe: bool = False
) -> list[DataStreamWriter]:
    """Writers of each sensor's daily number of readings and lowest, mean and highest temperature, and of a quarantine.

    The day is the UTC date of the record, not of the reading.  A late record
    corrects the row of its day, so a day's state is kept for good.  Started
    again with the same paths, the writers go on where they stopped.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int")).alias("day")
    parsed = parsed_records(consumed(records, dedupe=dedupe), keep=[day])
    days = parsed.filter("valid").groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("lowest"),
        F.avg("temperature").alias("mean"),
        F.max("temperature").alias("highest"),
    )
    upserts = (
        days.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/days")
        .foreachBatch(upsert_writer(f"{out_path}/days"))
    )
    return [upserts, append_to_files(_quarantine(parsed), f"{out_path}/quarantine", f"{checkpoint}/quarantine")]


def kafka_daily_temperatures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily temperature history of every sensor, after all records of 'sensor'."""
    run = new_run_folder(spark, "kafka_daily_temperatures")
    records = messages_stream(spark, data_dir)
    run_available(*daily_temperatures_job(records, f"{run}/out", f"{run}/checkpoint", dedupe=True))
    return read_upserted(spark, f"{run}/out/days", ["id", "day"])


def reformat_files_job(
    records: DataFrame, out_path: str, checkpoint: str, dedupe: bool = False
) -> list[DataStreamWriter]:
    """Writers of each reading as a formatted line of text files, and of a quarantine.

    This is the reformatting job between folders.  Between topics, run
    :func:`publish_job` with :func:`reformatted_records` and a broker's sink.
    Started again with the same paths, the writers go on where they stopped.
    """
    parsed = parsed_records(consumed(records, dedupe=dedupe))
    text = (
        parsed.filter("valid")
        .select(render_reading().alias("value"))
        .writeStream.format("text")
        .option("path", f"{out_path}/text")
        .option("checkpointLocation", f"{checkpoint}/text")
    )
    return [text, append_to_files(_quarantine(parsed), f"{out_path}/quarantine", f"{checkpoint}/quarantine")]


def stream_reformat_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed message files as lines of formatted text, read back from the files written."""
    run = new_run_folder(spark, "stream_reformat_messages")
    records = messages_stream(spark, data_dir)
    run_available(*reformat_files_job(records, f"{run}/out", f"{run}/checkpoint", dedupe=True))
    return spark.read.option("lineSep", "\n").text(f"{run}/out/text")


# -- audit of a dump -------------------------------------------------------------------------------

TOPIC_OFFSET_AUDIT_SQL = """
WITH seen AS (SELECT topic, "partition", "offset", count(*) AS n FROM sensor_messages GROUP BY ALL)
SELECT topic, "partition", 'missing' AS kind, before + 1 AS first_offset, "offset" - 1 AS last_offset
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before FROM seen)
WHERE "offset" - before > 1
UNION ALL
SELECT topic, "partition", 'repeated', min("offset"), max("offset")
FROM (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM seen WHERE n > 1)
GROUP BY topic, "partition", run
"""


def topic_offset_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset ranges that a dump of broker records lacks, and those it holds more than once."""
    return offset_audit(table(spark, data_dir, "sensor_messages"))


# -- merging three sources ------------------------------------------------------------------------

MERGED_READINGS_COLUMNS = ["source", "partition", "ref", "id", "timestamp", "temperature"]


def merge_reading_sources(readings: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Readings from a typed table, landed lines and broker records, with a source marker.

    All three are brought to one schema, checked, and unioned (duplicates
    kept).  Batch inputs give a batch, streaming inputs one stream.
    """
    from_table = readings.select(
        F.lit("table").alias("source"),
        F.lit(None).cast("int").alias("partition"),
        F.col("seq").alias("ref"),
        "id",
        "timestamp",
        "temperature",
    )
    from_files = readings_from_lines(lines, keep=("line_id",)).select(
        F.lit("file").alias("source"),
        F.lit(None).cast("int").alias("partition"),
        F.col("line_id").alias("ref"),
        "id",
        "timestamp",
        "temperature",
    )
    from_topic = _readings(consumed(records)).select(
        F.lit("topic").alias("source"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").alias("ref"),
        "id",
        "timestamp",
        "temperature",
    )
    return union_all(from_table, from_files, from_topic)


UNION_READING_SOURCES_SQL = f"""
SELECT 'table' AS source, NULL::INTEGER AS "partition", seq AS ref, id, "timestamp", temperature FROM sensor_readings
UNION ALL
SELECT 'file', NULL::INTEGER, line_id, id, "timestamp", temperature FROM {PARSED_LINES_SQL} WHERE valid
UNION ALL
SELECT 'topic', "partition", "offset", id, "timestamp", temperature FROM {PARSED_BODIES_SQL} WHERE valid
"""


def union_reading_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reading sources merged into one readings table with a source marker."""
    return merge_reading_sources(
        table(spark, data_dir, "sensor_readings"),
        table(spark, data_dir, "sensor_lines"),
        table(spark, data_dir, "sensor_messages"),
    )
