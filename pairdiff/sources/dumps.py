"""Reading MySQL dump files as typed tables.

A dump is text: comments, table definitions and ``INSERT`` statements of many
rows each, as ``mysqldump`` writes them.  Line breaks inside values are escaped
there, so a semicolon at the end of a line always ends a statement.  Spark splits
the files at those places, however large they are, and every task reads whole
statements of its own.

:func:`load_dump` reads the files once.  It sorts the ``INSERT`` statements by
table, then splits each table's statements into rows and casts the values to the
declared types.  A statement or value that cannot be read fails the load with an
error that names the table; no row is skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.names import col
from pairdiff.sources.staging import new_run_dir, stage
from pairdiff.sources.tables import SchemaMismatchError


class DumpError(ValueError):
    """A statement of a dump that cannot be read."""


STATEMENT_END = ";\n"

# What may stand before a statement: white space, comments to the end of a line and between /* and */.
PREAMBLE = r"\A(?:\s++|--[^\n]*+(?:\n|\z)|#[^\n]*+(?:\n|\z)|/\*(?s:.*?)\*/)*+"
INSERT = r"(?i:INSERT|REPLACE)(?i:\s+(?:IGNORE|LOW_PRIORITY|DELAYED|HIGH_PRIORITY))*\s+(?:(?i:INTO)\s+)?"
IDENTIFIER = r"(?:`((?:[^`]|``)+)`|([0-9A-Za-z_$]+))"

# MySQL string escapes: the character after the backslash and the byte it stands for.
# Any other character stands for itself, but before % and _ the backslash stays.
UNESCAPED = {b"0": b"\x00", b"b": b"\b", b"n": b"\n", b"r": b"\r", b"t": b"\t", b"Z": b"\x1a", b"%": b"\\%", b"_": b"\\_"}

_HEAD = re.compile(
    rb"\s*+(?:" + INSERT.encode() + IDENTIFIER.encode() + rb")\s*+(?:\(([^)]*+)\)\s*+)?VALUES?\s*+", re.IGNORECASE
)
_COLUMN = re.compile(IDENTIFIER.encode())
_VALUE = re.compile(
    rb"\s*+(?:"
    rb"(?P<null>NULL)"
    rb"|(?P<prefix>_[0-9a-z]++\s*+)?'(?P<text>(?:[^'\\]++|\\.|'')*+)'"
    rb"|(?:0x(?P<hex>[0-9a-f]++)|x'(?P<quoted_hex>[0-9a-f]*+)')"
    rb"|b'(?P<bits>[01]++)'"
    rb"|(?P<number>[-+]?[0-9.]++(?:e[-+]?[0-9]++)?)"
    rb")\s*+(?P<end>[,)])",
    re.IGNORECASE | re.DOTALL,
)
_BEFORE_ROW, _ESCAPE = re.compile(rb"\s*+\(\s*+"), re.compile(rb"\\(.)|''", re.DOTALL)


def _plain(text: bytes) -> bytes:
    """The value of a string literal's inside."""
    if b"\\" not in text and b"''" not in text:
        return text
    return _ESCAPE.sub(lambda m: b"'" if m[1] is None else UNESCAPED.get(m[1], m[1]), text)


def _value(m: re.Match) -> bytes | None:
    if m["null"]:
        return None
    if m["text"] is not None:
        return _plain(m["text"])
    digits = m["hex"] or m["quoted_hex"]
    if digits is not None:
        return bytes.fromhex(digits.decode().zfill(len(digits) + len(digits) % 2))
    if m["bits"]:
        return str(int(m["bits"], 2)).encode()
    return m["number"]


def statement_rows(statement: bytes, columns: list[str]) -> Iterator[list[bytes | None]]:
    """The rows of one ``INSERT`` statement, values as text in the order of ``columns``.

    Values follow the statement's own column list, else the order of
    ``columns``; a column that the list lacks is null.
    """
    head = _HEAD.match(statement)
    if not head:
        raise DumpError("no VALUES clause")
    places = list(range(len(columns)))
    if head[3] is not None:
        named = [(a or b).decode().replace("``", "`").lower() for a, b in _COLUMN.findall(head[3])]
        own = {name.lower(): i for i, name in enumerate(columns)}
        places = [own.get(name, -1) for name in named]
    at, end = head.end(), len(statement)
    while True:
        begin = _BEFORE_ROW.match(statement, at)
        if not begin:
            raise DumpError(f"no row at byte {at}")
        at, row = begin.end(), []
        while True:
            m = _VALUE.match(statement, at)
            if not m:
                raise DumpError(f"no value at byte {at}")
            row.append(_value(m))
            at = m.end()
            if m["end"] == b")":
                break
        if len(row) != len(places):
            raise DumpError(f"{len(row)} values for {len(places)} columns before byte {at}")
        values: list[bytes | None] = [None] * (len(columns) + 1)
        for place, value in zip(places, row):
            values[place] = value
        yield values[:-1]
        rest = statement[at : at + 64].lstrip()
        if rest[:1] == b",":
            at = statement.index(b",", at) + 1
        elif rest in (b"", b";") and not statement[at:end].strip(b" \t\r\n;"):
            return
        else:
            raise DumpError(f"neither another row nor the end at byte {at}")


def _typed(name: str, field: T.StructField, table: str) -> Column:
    """A text value as the declared type; one that doesn't fit fails, naming table and column."""
    text, dtype = col(name), field.dataType
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return text.alias(field.name)
    if isinstance(dtype, T.BooleanType):
        # A BIT(1) column is dumped as the character with that code.
        text = F.translate(text, "\x00\x01", "01")
    value = text.try_cast(dtype)
    message = F.concat(F.lit(f"dump of table {table}, column {field.name}: not a {dtype.simpleString()}: "), F.left(text, F.lit(100)))
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(dtype)).otherwise(value).alias(field.name)


def _table_rows(statements: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a table from its statements (statement)."""
    names = schema.fieldNames()
    binary = [isinstance(f.dataType, T.BinaryType) for f in schema.fields]

    def batch_of(rows: list[list[bytes | None]]) -> pa.RecordBatch:
        columns = [pa.array(values, pa.binary()) for values in zip(*rows)]
        return pa.record_batch([c if raw else c.cast(pa.string()) for c, raw in zip(columns, binary)], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for statement in batch.column(0):
                try:
                    rows = list(statement_rows(statement.as_py(), names))
                    yield batch_of(rows)
                except (DumpError, pa.ArrowInvalid) as e:
                    raise DumpError(f"dump of table {table}: an INSERT cannot be read: {e}") from e

    raw = T.StructType([T.StructField(n, T.BinaryType() if b else T.StringType()) for n, b in zip(names, binary)])
    return statements.mapInArrow(run, raw).select(*[_typed(f.name, f, table) for f in schema.fields])


def insert_statements(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(table, statement) of every ``INSERT`` in the dump files at ``path``."""
    chunks = spark.read.text(path, lineSep=STATEMENT_END, recursiveFileLookup=True)
    statement = F.regexp_replace("value", PREAMBLE, "")
    inserts = chunks.select(statement.alias("statement")).where(F.col("statement").rlike(r"\A(?i:INSERT|REPLACE)\b"))
    quoted, bare = (F.regexp_extract("statement", r"\A" + INSERT + IDENTIFIER, i) for i in (1, 2))
    name = F.concat(F.replace(quoted, F.lit("``"), F.lit("`")), bare)
    unnamed = F.concat(F.lit("an INSERT of the dump names no table: "), F.left("statement", F.lit(100)))
    return inserts.select(
        F.when(name == "", F.raise_error(unnamed).cast("string")).otherwise(F.lower(name)).alias("table"),
        F.col("statement").cast("binary").alias("statement"),
    )


def load_dump(
    spark: SparkSession, path: str | list[str], schemas: Mapping[str, T.StructType], out: str | None = None
) -> dict[str, DataFrame]:
    """Write each table of a dump as Parquet under ``out`` and return the tables.

    ``path`` names dump files or folders of them, ``schemas`` the tables to load
    with their columns and types; other tables of the dump are left alone.  Values
    without a column list come in the declared order.  Every dumped row is kept,
    repeats too, and null differs from the empty string.  A table without any
    ``INSERT`` is empty.  ``out`` must be new; by default it lies in the session's
    work folder.

    The dump must be UTF-8 and escape line breaks, as ``mysqldump`` does unless
    the server runs with ``NO_BACKSLASH_ESCAPES``.
    """
    base = out.rstrip("/") if out else new_run_dir(spark, "dump")
    names = {name.lower(): name for name in schemas}
    if len(names) < len(schemas):
        raise SchemaMismatchError("table names of a dump must differ in more than case")
    sorted_out = insert_statements(spark, path).where(F.col("table").isin(*names))
    sorted_out.write.partitionBy("table").parquet(f"{base}/_statements")
    layout = "statement binary, table string"
    statements = spark.read.schema(layout).parquet(f"{base}/_statements")
    return {
        name: stage(_table_rows(statements.where(F.col("table") == lower).select("statement"), name, schemas[name]), f"{base}/{name}")
        for lower, name in names.items()
    }
