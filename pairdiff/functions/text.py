"""Canonical text forms of typed values.

Row hashes, checksums, change reports and SQL literals all need one agreed
text form per value.  The forms follow what MySQL prints for the same value:

* integers and decimals in plain decimal, a leading minus for negatives;
* booleans as ``1`` / ``0``;
* dates as ``yyyy-MM-dd``;
* timestamps as ``yyyy-MM-dd HH:mm:ss.ffffff`` (always six fraction digits);
* strings exactly as stored;
* binary values as lower-case hex.

Every function here returns a Spark ``Column`` built from JVM-side built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.names import col


DATE_FORMAT = "yyyy-MM-dd"


class UnsupportedTypeError(TypeError):
    """Raised for column types that have no text or literal form."""


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff``, with the clock time as stored.

    Formatting functions move a timestamp without time zone through the
    session's zone, which shifts times that a clock change skips; a cast to
    string doesn't.
    """
    text = c.cast("string")
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))


def text_form(value: Column | str, dtype: T.DataType) -> Column:
    """Text form of one value; null stays null."""
    c = col(value) if isinstance(value, str) else value
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return c.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    raise UnsupportedTypeError(f"no text form for type {dtype.simpleString()}")


def text_columns(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Text forms of ``cols`` of ``df``, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [text_form(col(c), types[c]) for c in cols]


def joined_text(
    df: DataFrame,
    cols: Sequence[str],
    sep: str,
    null_text: str | None = None,
    extra: Sequence[Column] = (),
) -> Column:
    """Values of ``cols`` joined by ``sep``.

    With ``null_text=None`` a null value is skipped together with its
    separator (MySQL ``CONCAT_WS``); otherwise each null is written as
    ``null_text``.  ``extra`` columns are appended after the values.
    """
    parts = text_columns(df, cols)
    if null_text is not None:
        parts = [F.coalesce(p, F.lit(null_text)) for p in parts]
    return F.concat_ws(sep, *parts, *extra)


def null_bitmap(cols: Sequence[str]) -> Column:
    """One character per column, ``1`` if the value is null else ``0``."""
    return F.concat(*[F.when(col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])


def exact_encoding(df: DataFrame, cols: Sequence[str]) -> Column:
    """An injective text encoding of a whole row.

    Each value is written as ``N`` when null, else ``V<length>:<text>``, so
    no choice of values can move a null or a separator across a column
    boundary and still give the same string.
    """
    parts = []
    for c, t in zip(cols, text_columns(df, cols)):
        parts.append(
            F.when(t.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(t).cast("string"), F.lit(":"), t)
            )
        )
    return F.concat(*parts) if parts else F.lit("")
