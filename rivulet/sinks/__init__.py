"""Output connectors: labelled text, broker records, per-batch tables and a journal."""

from rivulet.sinks.broker import broker_records, kafka_sink_options, write_kafka_stream
from rivulet.sinks.journal import journal_writer, read_journal, register_journal_sink
from rivulet.sinks.tables import (
    batch_outputs_writer,
    compact_upserts,
    read_batch_table,
    read_upserted,
    upsert_writer,
    write_batch_outputs,
)
from rivulet.sinks.text import console_preview, labelled_text, text_stream_writer, write_text

__all__ = [
    "batch_outputs_writer",
    "broker_records",
    "compact_upserts",
    "console_preview",
    "journal_writer",
    "kafka_sink_options",
    "labelled_text",
    "read_batch_table",
    "read_journal",
    "read_upserted",
    "register_journal_sink",
    "text_stream_writer",
    "upsert_writer",
    "write_batch_outputs",
    "write_kafka_stream",
    "write_text",
]
