"""The repair script: what a sync can't mend, because the live keys don't identify rows.

A sync leaves live keys alone that have a null part or different rows, and it
can't remove one copy of a repeated row.  The repair deletes all rows of such a
key and inserts the source's row again, so that both scripts together, in
either order, leave exactly the source's distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.functions.literals import key_condition, quote_ident, sql_literal
from pairdiff.functions.names import cols
from pairdiff.operators import diff as D
from pairdiff.operators.statements import insert_header, value_tuple
from pairdiff.plans import script as P
from pairdiff.sources.staging import stage

REPORT_COLUMNS = ("table_name", "reason", "live_rows", "delete_statement", "insert_statement")


def table_repairs(pair: P.TablePair, work: str) -> DataFrame:
    """One row per broken live key: ``key`` and the columns of ``REPORT_COLUMNS``.

    A key is broken if a part is null or several rows carry it; nulls group
    together.  ``insert_statement`` is null where the source lacks the key.  A
    key for which the source itself holds different rows is left out, since
    nothing says which of them is right.  Broken keys are written under
    ``work`` first; whole source rows are read for them alone.
    """
    a = D.align(pair.source, pair.target, pair.keys)
    key = F.struct(*cols(a.keys)).alias("key")
    broken = stage(D.key_violations(a.target, a.keys).select(key, "row_count", "distinct_rows"), f"{work}/broken-{pair.name}")
    rows = a.source.select(key, F.struct(*cols(a.columns)).alias("row")).join(broken.select("key"), "key", "left_semi")
    wanted = rows.groupBy("key").agg(F.min("row").alias("row"), F.max("row").alias("high"))
    parts = [F.col("key")[k] for k in a.keys]
    conditions = [key_condition(k, sql_literal(p, a.types[k]), p.isNull()) for k, p in zip(a.keys, parts)]
    return broken.join(wanted, "key", "left").where("row <=> high").select(
        "key",
        F.lit(pair.name).alias("table_name"),
        F.when(reduce(lambda x, y: x | y, [p.isNull() for p in parts]), F.lit("null_key"))
        .when(F.col("distinct_rows") > 1, F.lit("conflict"))
        .otherwise(F.lit("repeat"))
        .alias("reason"),
        F.col("row_count").alias("live_rows"),
        F.concat(
            F.lit(f"DELETE FROM {quote_ident(pair.name)} WHERE "), F.concat_ws(" AND ", *conditions), F.lit(";")
        ).alias("delete_statement"),
        F.when(
            F.col("row").isNotNull(),
            F.concat(F.lit(insert_header(pair.name, a.columns)), value_tuple(a.columns, a.types, "row"), F.lit(";")),
        ).alias("insert_statement"),
    )


def _statements(repairs: DataFrame) -> DataFrame:
    """The deletes of a table's repairs, then its inserts, in the form that scripts are put together from."""
    return repairs.select(
        F.col("key").alias("ord"),
        F.lit(1).alias("rows"),
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("section_idx"), F.lit("delete").alias("section"), F.col("delete_statement").alias("statement")),
                F.struct(F.lit(2).alias("section_idx"), F.lit("insert").alias("section"), F.col("insert_statement").alias("statement")),
            )
        ),
    ).where("statement IS NOT NULL")


def repair_script(spark: SparkSession, pairs: Sequence[P.TablePair], target_database: str, out_dir: str) -> DataFrame:
    """Write the repair script of all tables under ``out_dir`` and return its report, one row per broken key.

    The text files have the sync script's frame, so the repair is one
    transaction too; all deletes of a table come before its inserts.
    """

    def build(numbered: tuple[int, P.TablePair]) -> tuple[DataFrame, tuple[int, P.TablePair, dict]]:
        idx, pair = numbered
        repairs = stage(table_repairs(pair, out_dir), f"{out_dir}/repairs-{pair.name}")
        return repairs, (idx, pair, P.write_positioned(_statements(repairs), pair.name, f"{out_dir}/parts/{pair.name}"))

    with ThreadPoolExecutor(max_workers=len(pairs)) as pool:
        reports, parts = zip(*pool.map(build, enumerate(pairs)))
    P.write_text_files(P.assemble_script(spark, parts, target_database), f"{out_dir}/script")
    return reduce(DataFrame.unionByName, [r.select(*REPORT_COLUMNS) for r in reports])
