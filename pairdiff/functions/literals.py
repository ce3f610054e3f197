"""MySQL literals and identifiers as Spark column expressions.

Statements are rendered on the executors, one row at a time, with built-in
string functions only; no value ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.names import col
from pairdiff.functions.text import DATE_FORMAT, UnsupportedTypeError, timestamp_text


# MySQL string escapes, in the order they must be applied: the backslash
# first, then NUL, newline, carriage return, single quote, double quote and
# Ctrl-Z, each written as a backslash followed by the second character.
STRING_ESCAPES = (
    ("\\", "\\\\"),
    ("\x00", "\\0"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("'", "\\'"),
    ('"', '\\"'),
    ("\x1a", "\\Z"),
)


def quote_ident(name: str) -> str:
    """Backtick-quoted identifier; embedded backticks are doubled."""
    return "`" + name.replace("`", "``") + "`"


def escape_string(c: Column) -> Column:
    """Escape a string for use inside a single-quoted MySQL literal."""
    out = c
    for raw, escaped in STRING_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def _quoted(c: Column) -> Column:
    return F.concat(F.lit("'"), c, F.lit("'"))


def sql_literal(value: Column | str, dtype: T.DataType) -> Column:
    """MySQL literal of one value: ``NULL``, a bare number, or a quoted string."""
    c = col(value) if isinstance(value, str) else value
    if isinstance(dtype, T.StringType):
        body = _quoted(escape_string(c))
    elif isinstance(dtype, T.BooleanType):
        body = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        body = c.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        body = F.when(
            F.isnan(c) | (F.abs(c) == F.lit(float("inf"))),
            F.raise_error(F.lit("NaN and infinity have no MySQL literal")),
        ).otherwise(c.cast("string"))
    elif isinstance(dtype, T.DateType):
        body = _quoted(F.date_format(c, DATE_FORMAT))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        body = _quoted(timestamp_text(c))
    elif isinstance(dtype, T.BinaryType):
        body = F.concat(F.lit("X'"), F.upper(F.hex(c)), F.lit("'"))
    else:
        raise UnsupportedTypeError(f"no MySQL literal for type {dtype.simpleString()}")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(body)


def literal_columns(df: DataFrame) -> DataFrame:
    """Every cell of ``df`` as a MySQL literal; same column names and order, all strings."""
    return df.select(*[sql_literal(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def assignment(name: str, literal: Column) -> Column:
    """```name`=literal``."""
    return F.concat(F.lit(quote_ident(name) + "="), literal)


def key_condition(name: str, literal: Column, is_null: Column | None = None) -> Column:
    """```name`=literal`` or ```name` IS NULL`` when ``is_null`` holds."""
    cond = F.concat(F.lit(quote_ident(name) + "="), literal)
    if is_null is None:
        return cond
    return F.when(is_null, F.lit(quote_ident(name) + " IS NULL")).otherwise(cond)
