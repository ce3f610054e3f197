"""SQL statements that replay a change set on a MySQL target.

Every statement is rendered by JVM-side string functions on the executors;
no row goes through Python or the driver.  Inserts are grouped into
multi-row ``INSERT ... VALUES`` statements of at most ``batch_size`` rows
each.  The grouping is computed where the rows already are: each partition
of the change set (hash-partitioned on the key by the diff) is sorted by
key and cut into consecutive runs, so only the small rendered tuples are
shuffled to be joined into statements, and every batch holds 1 to
``batch_size`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.literals import assignment, key_condition, quote_ident, sql_literal
from pairdiff.functions.names import col, cols
from pairdiff.operators import diff as D
from pairdiff.sources.staging import new_run_dir, stage


SECTIONS = ("delete", "update", "insert")
DEFAULT_BATCH = 200


def _where_keys(keys: Sequence[str], types: dict[str, T.DataType], row: str | None = None) -> Column:
    def ref(k: str) -> Column:
        return col(k) if row is None else F.col(row)[k]

    return F.concat_ws(" AND ", *[key_condition(k, sql_literal(ref(k), types[k])) for k in keys])


def delete_statement(table: str, keys: Sequence[str], types: dict[str, T.DataType]) -> Column:
    """``DELETE FROM `t` WHERE `k`=v AND ...;`` from the key columns of the current row."""
    return F.concat(F.lit(f"DELETE FROM {quote_ident(table)} WHERE "), _where_keys(keys, types), F.lit(";"))


def delete_statements(keys_df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One ``DELETE`` per row of ``keys_df`` (a frame of key columns)."""
    keys = D.check_keys(keys)
    types = {f.name: f.dataType for f in keys_df.schema.fields}
    return keys_df.select(*cols(keys), delete_statement(table, keys, types).alias("statement"))


def update_statement(
    table: str,
    keys: Sequence[str],
    values: Sequence[str],
    types: dict[str, T.DataType],
    unique: Sequence[str] = (),
) -> Column:
    """``UPDATE `t` SET <changed columns> WHERE <keys> [AND <old unique values>];`` for a change-set row.

    Only columns listed in ``changed`` are set, to the source value.  Unique
    columns filter on the target's (old) value, ``IS NULL`` when it is null.
    """
    sets = F.concat_ws(
        ",",
        *[
            F.when(F.array_contains(F.col("changed"), v), assignment(v, sql_literal(F.col("src")[v], types[v])))
            for v in values
        ],
    )
    conds = [key_condition(k, sql_literal(col(k), types[k])) for k in keys]
    conds += [
        key_condition(u, sql_literal(F.col("tgt")[u], types[u]), F.col("tgt")[u].isNull()) for u in unique
    ]
    return F.concat(
        F.lit(f"UPDATE {quote_ident(table)} SET "), sets, F.lit(" WHERE "), F.concat_ws(" AND ", *conds), F.lit(";")
    )


def update_statements(
    changes: DataFrame, table: str, keys: Sequence[str], types: dict[str, T.DataType], unique: Sequence[str] = ()
) -> DataFrame:
    keys = D.check_keys(keys)
    values = [c for c in types if c not in keys]
    upd = changes.where(F.col("op") == D.UPDATE)
    return upd.select(*cols(keys), update_statement(table, keys, values, types, unique).alias("statement"))


def insert_set_statement(table: str, cols: Sequence[str], types: dict[str, T.DataType]) -> Column:
    """Single-row ``INSERT INTO `t` SET `a`=1,`b`='x';`` from the current row's columns."""
    sets = F.concat_ws(",", *[assignment(c, sql_literal(col(c), types[c])) for c in cols])
    return F.concat(F.lit(f"INSERT INTO {quote_ident(table)} SET "), sets, F.lit(";"))


def insert_statements(rows: DataFrame, table: str) -> DataFrame:
    """One single-row ``INSERT ... SET`` per row of ``rows``; no multi-row header is emitted."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(*cols(rows.columns), insert_set_statement(table, rows.columns, types).alias("statement"))


def value_tuple(cols: Sequence[str], types: dict[str, T.DataType], row: str | None = None) -> Column:
    """``(v1,v2,...)`` of MySQL literals, from the current row's columns or from the struct ``row``."""
    values = [sql_literal(col(c) if row is None else F.col(row)[c], types[c]) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))


def insert_header(table: str, names: Sequence[str]) -> str:
    """What stands before the tuples of an ``INSERT ... VALUES``, its newline included."""
    return f"INSERT INTO {quote_ident(table)}(" + ",".join(quote_ident(c) for c in names) + ") VALUES\n"


def bulk_insert_statements(
    rows: DataFrame,
    table: str,
    keys: Sequence[str],
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """Multi-row ``INSERT INTO `t`(cols) VALUES`` statements of 1 to ``batch_size`` rows.

    Returns ``batch_rows``, ``statement`` and ``first_key`` (the smallest
    key of the batch, as a struct, for ordering).  ``rows`` should hold one
    row per key.  Each partition is sorted by key and cut into runs of
    ``batch_size``; a row's run is (partition, position // batch_size), read
    from ``monotonically_increasing_id``, which is stable because the sort
    makes the order inside a partition deterministic.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    keys = D.check_keys(keys)
    names = rows.columns
    types = {f.name: f.dataType for f in rows.schema.fields}
    positioned = rows.sortWithinPartitions(*cols(keys)).select(
        F.struct(*cols(keys)).alias("_key"),
        value_tuple(names, types).alias("_tuple"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    part = F.shiftright(F.col("_pos"), 33)
    index = F.col("_pos") - F.shiftleft(part, 33)
    batched = positioned.withColumn("_batch", F.struct(part.alias("p"), F.floor(index / F.lit(batch_size)).alias("b")))
    grouped = batched.groupBy("_batch").agg(
        F.sort_array(F.collect_list(F.struct("_key", "_tuple"))).alias("_items"),
    )
    return grouped.select(
        F.size("_items").cast("int").alias("batch_rows"),
        F.concat(
            F.lit(insert_header(table, names)),
            F.array_join(F.transform("_items", lambda x: x["_tuple"]), ",\n"),
            F.lit(";"),
        ).alias("statement"),
        F.col("_items")[0]["_key"].alias("first_key"),
    )


def table_statements(
    changes: DataFrame,
    table: str,
    keys: Sequence[str],
    types: dict[str, T.DataType],
    unique: Sequence[str] = (),
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """All statements that replay ``changes`` on ``table``, with their replay position.

    Columns: ``section`` (delete, update, insert), ``section_idx`` (0-2),
    ``ord`` (key struct ordering statements inside a section), ``rows``
    (rows the statement covers) and ``statement``.  Deletes come before
    updates before inserts, so a key that moves can never collide.
    """
    keys = D.check_keys(keys)
    values = [c for c in types if c not in keys]
    dels = changes.where(F.col("op") == D.DELETE).select(
        F.lit("delete").alias("section"),
        F.lit(0).alias("section_idx"),
        F.struct(*cols(keys)).alias("ord"),
        F.lit(1).alias("rows"),
        delete_statement(table, keys, types).alias("statement"),
    )
    parts = [dels]
    if values:
        upd = changes.where(F.col("op") == D.UPDATE).select(
            F.lit("update").alias("section"),
            F.lit(1).alias("section_idx"),
            F.struct(*cols(keys)).alias("ord"),
            F.lit(1).alias("rows"),
            update_statement(table, keys, values, types, unique).alias("statement"),
        )
        parts.append(upd)
    ins_rows = changes.where(F.col("op") == D.INSERT).select("src.*")
    ins = bulk_insert_statements(ins_rows, table, keys, batch_size).select(
        F.lit("insert").alias("section"),
        F.lit(2).alias("section_idx"),
        F.col("first_key").alias("ord"),
        F.col("batch_rows").alias("rows"),
        "statement",
    )
    parts.append(ins)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_statements(
    source: DataFrame,
    target: DataFrame,
    table: str,
    keys: Sequence[str],
    unique: Sequence[str] = (),
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """Diff ``source`` against ``target`` and render the statements of :func:`table_statements`.

    The changes are written once and read for each kind of statement.
    """
    a = D.align(source, target, D.check_keys(keys))
    changes = stage(D.compare_changes(a), new_run_dir(source.sparkSession, "changes"))
    return table_statements(changes, table, a.keys, a.types, unique, batch_size)
