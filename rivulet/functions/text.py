"""Column expressions for splitting and measuring text.

Every function here returns a ``Column`` built from Spark's own string
functions, so it runs inside whole-stage codegen and works unchanged on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions._cols import as_col


def split_words(line: Column | str) -> Column:
    """Split a line into words at every single U+0020 space.

    The rule is that of a classic ``String.split(" ")``: leading and inner
    empty tokens are kept (they count as the empty word), trailing empty
    tokens are dropped, an empty line yields one empty token and a line made
    only of spaces yields none.  Tabs and other white space stay inside
    tokens.  Spark's ``split`` keeps trailing empties, so trailing spaces are
    trimmed first.
    """
    c = as_col(line)
    trimmed = F.rtrim(c)  # removes trailing U+0020 only
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line at every ``sep`` and drop trailing empty fields.

    ``''`` gives ``['']``, a line of only separators gives ``[]`` and
    ``'a,,b,,'`` gives ``['a', '', 'b']``.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    c = as_col(line)
    esc = "\\" + sep
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, esc, -1))
    )


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: code points above U+FFFF count twice.

    This is how JVM strings measure length; Spark's ``length`` counts code
    points instead.
    """
    c = as_col(text)
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")


def split_lines(text: Column | str) -> Column:
    """Cut a text into lines at every U+000A; carriage returns stay."""
    return F.split(as_col(text), "\n", -1)


def starts_with(text: Column | str, prefix: str) -> Column:
    """Case-sensitive, code-point-wise prefix test; an empty prefix keeps all."""
    c = as_col(text)
    if prefix == "":
        return c.isNotNull()
    return c.startswith(prefix)


def labelled(text: Column | str, label: str | None) -> Column:
    """Prefix ``text`` with ``'<label>> '`` the way a labelled print sink does."""
    c = as_col(text)
    if label is None:
        return c
    return F.concat(F.lit(f"{label}> "), c)
