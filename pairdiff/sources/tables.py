"""Reading one side of a comparison.

A *location* is where one copy of the database lives.  It can be

* a directory holding one Parquet file or folder per table
  (``<dir>/<table>.parquet``, or ``<dir>/<table>`` when that exists);
* ``catalog:<namespace>`` for tables registered in the Spark catalog;
* a ``jdbc:`` URL, read with Spark's JDBC source and the options given:
  ``user``, ``password``, ``driver``, ``fetchsize`` and, to read large tables in
  parallel, ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``;
* a :class:`Database`, which carries any of these together with its options.

Reads are lazy: selecting columns and filtering afterwards lets Catalyst
push both into the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pairdiff.functions.names import col


class SchemaMismatchError(ValueError):
    """A table or column the comparison needs is missing or has another type."""


@dataclass(frozen=True)
class Database:
    """A location with the options that reading it needs.

    ``options`` hold for every table, such as the login; ``table_options`` for
    the table named, such as the column to partition its read on.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


def table_path(location: str, table: str) -> str:
    """Path of ``table`` inside a directory location."""
    base = location.rstrip("/")
    plain = f"{base}/{table}"
    if "://" not in base and os.path.isdir(plain):
        return plain
    return f"{base}/{table}.parquet"


def read_table(
    spark: SparkSession,
    location: str | Database,
    table: str,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Lazily read ``table`` from ``location`` (directory, catalog, JDBC URL or one with options)."""
    if isinstance(location, Database):
        options = {**location.options, **location.table_options.get(table, {}), **(jdbc_options or {})}
        return read_table(spark, location.location, table, options)
    if location.startswith("catalog:"):
        namespace = location[len("catalog:"):]
        return spark.table(f"{namespace}.{table}" if namespace else table)
    if location.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", table)
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.parquet(table_path(location, table))


def resolve_columns(df: DataFrame, columns: Sequence[str], table: str = "table") -> list[str]:
    """Map requested names to the frame's names, case-insensitively; fail naming any missing one."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise SchemaMismatchError(f"{table}: column(s) not found: {', '.join(missing)}")
    return [by_lower[c.lower()] for c in columns]


def select_columns(df: DataFrame, columns: Sequence[str], table: str = "table") -> DataFrame:
    """Select ``columns`` in list order under the requested names."""
    actual = resolve_columns(df, columns, table)
    return df.select(*[col(a).alias(c) for a, c in zip(actual, columns)])


def table_scan(
    spark: SparkSession,
    location: str | Database,
    table: str,
    columns: Sequence[str] | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one side's table in full with an explicit column list.

    Column names match case-insensitively; a listed column that the table
    lacks fails at once, naming it.  Rows, repeats and values are unchanged.
    ``jdbc_options`` apply to ``jdbc:`` locations; without a partition column
    one task reads the whole table.
    """
    df = read_table(spark, location, table, jdbc_options)
    if columns is None:
        return df
    return select_columns(df, columns, table)


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read ``path`` and check that it has every declared column with the declared type.

    Extra columns in the file are ignored; the result has exactly the
    declared columns, in declared order.
    """
    df = spark.read.parquet(path)
    actual = {f.name.lower(): f for f in df.schema.fields}
    for field in schema.fields:
        found = actual.get(field.name.lower())
        if found is None:
            raise SchemaMismatchError(f"{table}: declared column {field.name} is missing")
        if found.dataType != field.dataType:
            raise SchemaMismatchError(
                f"{table}: column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*[col(actual[f.name.lower()].name).alias(f.name) for f in schema.fields])


def save_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int, fmt: str = "parquet") -> None:
    """Save ``df`` as catalog table ``table``, bucketed and sorted on ``keys``.

    When both copies of a table are saved this way with the same bucket
    count, grouping and joining on the key need no shuffle at all: each
    bucket of one side meets the same bucket of the other in one task.
    """
    df.write.format(fmt).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
