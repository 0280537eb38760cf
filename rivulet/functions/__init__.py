"""Scalar column expressions: text splitting, reading parse/render, message decoding."""

from rivulet.functions.messages import decode_lenient, decode_strict, encode_utf8, strip_final_newline
from rivulet.functions.readings import (
    READING_SCHEMA,
    epoch_seconds,
    parse_double_field,
    parse_long_field,
    parse_reading,
    render_reading,
    temperature_tag,
)
from rivulet.functions.text import labelled, split_fields, split_lines, split_words, starts_with, utf16_length

__all__ = [
    "READING_SCHEMA",
    "decode_lenient",
    "decode_strict",
    "encode_utf8",
    "epoch_seconds",
    "labelled",
    "parse_double_field",
    "parse_long_field",
    "parse_reading",
    "render_reading",
    "split_fields",
    "split_lines",
    "split_words",
    "starts_with",
    "strip_final_newline",
    "temperature_tag",
    "utf16_length",
]
