"""Column expressions for message-broker records (Kafka source schema)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions._cols import as_col


def decode_lenient(value: Column | str) -> Column:
    """Decode bytes as UTF-8; null stays null.

    The first bytes of a character that is cut short become one U+FFFD, and so does every other invalid byte.
    """
    return F.make_valid_utf8(as_col(value).cast("string"))


def decode_strict(value: Column | str) -> Column:
    """Decode bytes as UTF-8, or null when the body is null or not valid UTF-8."""
    s = as_col(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def strip_final_newline(text: Column | str) -> Column:
    """Remove one trailing ``\\n`` (a carriage return before it is left to the parser)."""
    return F.regexp_replace(as_col(text), r"\n\z", "")


def encode_utf8(text: Column | str) -> Column:
    """Text to UTF-8 bytes, the form a broker sink expects in ``value``."""
    return F.encode(as_col(text), "UTF-8")
