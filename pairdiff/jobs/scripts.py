"""Statement and sync-script jobs over the broadcast-guide database."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.functions.hashing import exact_fingerprint, slice_sums
from pairdiff.functions.literals import literal_columns
from pairdiff.jobs import catalog as C
from pairdiff.operators import diff as D
from pairdiff.operators import statements as S
from pairdiff.plans import repair
from pairdiff.plans import script as P
from pairdiff.sources.staging import new_run_dir, publish, work_dir


def channel_sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    return literal_columns(C.source(spark, data_dir, C.CHANNEL))


def person_delete_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return S.delete_statements(D.rows_to_delete(s, t, C.PERSON.keys), "person", C.PERSON.keys)


def channel_update_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.CHANNEL)
    a = D.align(s, t, C.CHANNEL.keys)
    return S.update_statements(D.compare_changes(a), "channel", C.CHANNEL.keys, a.types, unique=["strshortname"])


def keyword_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PROGRAMME_KEYWORD)
    return S.insert_statements(D.rows_to_insert(s, t, C.PROGRAMME_KEYWORD.keys), "programme_keyword")


def person_bulk_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    rows = D.compare_changes(D.align(s, t, C.PERSON.keys)).where(F.col("op") == D.INSERT).select("src.*")
    return S.bulk_insert_statements(rows, "person", C.PERSON.keys).select("batch_rows", "statement")


def person_sync_table_script(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return S.change_statements(s, t, "person", C.PERSON.keys).select("section", "rows", "statement")


def guide_pairs(spark: SparkSession, data_dir: str, reverse: bool = False) -> list[P.TablePair]:
    pairs = []
    for e in C.ENTITIES:
        s, t = C.pair(spark, data_dir, e)
        if reverse:
            s, t = t, s
        pairs.append(P.TablePair(e.name, s, t, e.keys))
    return pairs


def sync_database_script(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare every export table with its live copy and write the ordered sync script."""
    out_dir = out_dir or new_run_dir(spark, "sync")
    return P.sync_script(spark, guide_pairs(spark, data_dir), C.TARGET_DATABASE, out_dir).select(*P.SCRIPT_COLUMNS)


def _stable_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    tag = hashlib.sha1(C.place_name(spark, data_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}-{tag}"


def sync_database_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sync script under a folder fixed by the arguments, so a stopped run picks up where it left off."""
    out_dir = out_dir or _stable_dir(spark, "sync-resumable", data_dir)
    return P.sync_script(spark, guide_pairs(spark, data_dir), C.TARGET_DATABASE, out_dir).select(*P.SCRIPT_COLUMNS)


def rollback_script(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reverse script (export back to live content), written next to the sync script.

    It runs on the synchronised live database, so its frame selects the live
    database, like the sync script's.  ``out_dir`` is the folder of a sync
    run; without one, both scripts are written to a new folder.
    """
    if out_dir is None:
        out_dir = new_run_dir(spark, "sync")
        sync_database_script(spark, data_dir, out_dir)
    pairs = guide_pairs(spark, data_dir, reverse=True)
    return P.sync_script(spark, pairs, C.TARGET_DATABASE, f"{out_dir}/rollback").select(*P.SCRIPT_COLUMNS)


def live_repair_script(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statements for the live keys that a sync leaves alone: repeated rows, conflicting and null keys."""
    out_dir = out_dir or new_run_dir(spark, "repair")
    return repair.repair_script(spark, guide_pairs(spark, data_dir), C.TARGET_DATABASE, out_dir)


def checksum_gated_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sync script, diffing only tables whose whole-table signatures differ.

    The signatures cost one scan and a partial aggregate per copy; only one
    row per table reaches the driver to decide what to skip.  Skipped tables
    are recorded under ``<out_dir>/skipped_tables``.
    """
    from pairdiff.jobs.checksums import database_checksum_compare

    out_dir = out_dir or new_run_dir(spark, "gated-sync")
    sig = database_checksum_compare(spark, data_dir)
    same = [r["table_name"] for r in sig.select("table_name", "same").collect() if r["same"]]
    # The signatures can't tell a null from its marker; skipping a table takes equal exact ones.
    same = [e.name for e in C.ENTITIES if e.name in same and _exactly_equal(*C.pair(spark, data_dir, e))]
    publish(spark, spark.createDataFrame([(n,) for n in same], "table_name string"), f"{out_dir}/skipped_tables")
    return P.sync_script(spark, guide_pairs(spark, data_dir), C.TARGET_DATABASE, out_dir, skip=same).select(
        *P.SCRIPT_COLUMNS
    )


def _exactly_equal(source: DataFrame, target: DataFrame) -> bool:
    """Whether the copies hold the same rows, by sums of digests in which every value shows."""
    a = D.align(source, target)
    totals = [
        df.select(exact_fingerprint(df, a.columns).alias("_h")).agg(F.count(F.lit(1)), *slice_sums(F.col("_h"), 8)).first()
        for df in (a.source, a.target)
    ]
    return totals[0] == totals[1]


def script_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.statement_counts(guide_pairs(spark, data_dir))


def sync_script_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements and bytes of the database sync script per table and section, to plan its replay."""
    return P.script_size(guide_pairs(spark, data_dir), C.TARGET_DATABASE)
