"""Column expressions for sensor readings: schema, parsing, rendering, routing.

A reading is three top-level columns, ``id string, timestamp long,
temperature double``.  The timestamp is an opaque number (seconds for some
sensors, milliseconds for others) and is never interpreted as event time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions._cols import as_col
from rivulet.functions.text import split_fields

READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

# A timestamp field: optional sign, then ASCII digits.  Range is checked by
# the cast (a 20-digit number overflows and fails).
_LONG_PATTERN = r"^[+-]?[0-9]+\z"
# A temperature field after trimming: optional sign, then NaN, Infinity or a
# decimal with optional fraction and exponent (no hex, no type suffix).
_DOUBLE_PATTERN = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
# Characters U+0000..U+0020 at either end, as a JVM ``String.trim`` strips.
_CONTROLS = "".join(map(chr, range(0x21)))


def parse_long_field(field: Column | str) -> Column:
    """Strict 64-bit integer parse: null unless ``[+-]?digits`` within range."""
    c = as_col(field)
    return F.when(c.rlike(_LONG_PATTERN), c.try_cast("bigint"))


def parse_double_field(field: Column | str) -> Column:
    """Strict double parse of a field trimmed of characters up to U+0020."""
    c = F.btrim(as_col(field), F.lit(_CONTROLS))
    return F.when(c.rlike(_DOUBLE_PATTERN), c.try_cast("double"))


def parse_reading(line: Column | str, sep: str = ",") -> Column:
    """Parse ``id,timestamp,temperature`` into a struct.

    Fields: ``id`` (field 1 verbatim, no trimming or unquoting; null when the
    line has no field), ``timestamp``, ``temperature`` and ``valid`` (all
    three present).  Extra fields are ignored.  Nothing here raises, so the
    expression can feed both the lenient and the strict parsers.
    """


    def parsed(fields: Column) -> Column:
        return F.struct(
            F.get(fields, F.lit(0)).alias("id"),
            parse_long_field(F.get(fields, F.lit(1))).alias("timestamp"),
            parse_double_field(F.get(fields, F.lit(2))).alias("temperature"),
        )

    def checked(r: Column) -> Column:
        valid = r["id"].isNotNull() & r["timestamp"].isNotNull() & r["temperature"].isNotNull()
        return F.struct(
            r["id"].alias("id"), r["timestamp"].alias("timestamp"), r["temperature"].alias("temperature"), valid.alias("valid")
        )

    # Lambda variables hold the fields, and then the parsed values, so that each is worked out once.
    return F.transform(F.transform(F.array(split_fields(line, sep)), parsed), checked)[0]


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def shortest_decimal(number: Column) -> Column:
    """The shortest decimal that reads back to the same double, as text in the JVM style.

    Some JVMs write surplus digits where they use an exponent, so fewer are tried first there.  Between 2^53 and 2^63,
    where that is common, doubles are whole numbers and are rounded from their exact value.
    """
    plain = number.cast("string")
    whole = F.when(F.abs(number).between(2.0**53, 2.0**63 - 1024), F.abs(number)).cast("bigint").cast("decimal(19,0)")
    tries = []
    for digits in (15, 16, 17):
        dropped = F.greatest(F.length(whole.cast("string")) - digits, F.lit(0))
        unit = F.element_at(F.array(*(F.lit(10**i) for i in range(5))), dropped + 1).cast("decimal(5,0)")
        kept = F.call_function("div", 2 * whole + unit, 2 * unit).cast("string")
        exact = F.concat(
            F.when(number < 0, "-").otherwise(""), F.left(kept, F.lit(1)), F.lit("."), F.substr(kept, F.lit(2)),
            F.lit("E"), (F.length(kept) - 1 + dropped).cast("string"),
        )
        text = F.coalesce(exact, F.format_string(f"%.{digits - 1}E", number))
        # 8.41000000000000E+21 becomes 8.41E21
        short = F.regexp_replace(F.regexp_replace(text, r"(\.\d+?)0*E", "$1E"), r"E\+?(-?)0*(\d)", "E$1$2")
        tries.append(F.when(text.try_cast("double") == number, short))
    return F.when(plain.contains("E"), F.coalesce(*tries, plain)).otherwise(plain)


def render_reading(
    id_col: Column | str = "id",
    ts_col: Column | str = "timestamp",
    temp_col: Column | str = "temperature",
) -> Column:
    """Format a reading as ``SensorReading{id='..', timestamp=.., temperature=..}``.

    Temperatures are the shortest decimals that read back to the same double,
    in the JVM style (``30.0``, ``1.0E-4``, ``1.0E7``, ``NaN``, ``-0.0``).
    Nulls print as ``null``; the id is not escaped.
    """
    return F.concat(
        F.lit("SensorReading{id='"),
        _text_or_null(as_col(id_col)),
        F.lit("', timestamp="),
        _text_or_null(as_col(ts_col)),
        F.lit(", temperature="),
        F.coalesce(shortest_decimal(as_col(temp_col)), F.lit("null")),
        F.lit("}"),
    )


def temperature_tag(temp: Column | str = "temperature", threshold: float = 30.0) -> Column:
    """``'low'`` below ``threshold``, ``'high'`` at or above it or NaN, null if null.

    Spark orders NaN above every number, so ``>=`` already sends NaN high.
    """
    t = as_col(temp)
    return F.when(t < F.lit(threshold), F.lit("low")).when(t.isNotNull(), F.lit("high"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a timestamp, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), as_col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
