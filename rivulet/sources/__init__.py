"""Input connectors: text folders, file streams, broker records, sockets and a seq-range source."""

from rivulet.sources.broker import (
    KAFKA_SOURCE_SCHEMA,
    kafka_source_options,
    read_kafka,
    record_bodies,
    record_lines,
    topic_records,
)
from rivulet.sources.inline import inline_rows, inline_values
from rivulet.sources.files import read_text_folder, read_text_lines, table_stream, text_stream
from rivulet.sources.seq_range import SeqRangeSource, register_seq_range_source, seq_range_stream
from rivulet.sources.socket import socket_lines, socket_source_options

__all__ = [
    "KAFKA_SOURCE_SCHEMA",
    "SeqRangeSource",
    "inline_rows",
    "inline_values",
    "kafka_source_options",
    "read_kafka",
    "read_text_folder",
    "read_text_lines",
    "record_bodies",
    "record_lines",
    "register_seq_range_source",
    "seq_range_stream",
    "socket_lines",
    "socket_source_options",
    "table_stream",
    "text_stream",
    "topic_records",
]
