"""Signatures of a large table that are kept between runs and follow its changed files.

The store holds one partial signature per folder of the table (one partition)
and group, next to a digest of the names, sizes and times of each folder's
files.  A refresh lists the files, signs the folders whose digest is new and
keeps the partial signatures of all others, so no row of an unchanged folder is
read.  Sums don't depend on their order, so the partial ones add up to the
signature of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.functions.names import cols
from pairdiff.operators.checksums import SUM_NAMES, SUM_SEPARATOR, row_hash, slice_sum_columns, with_signature
from pairdiff.sources.staging import current, fresh_name, publish, read_current, stage

FOLDER = "^(.*)/[^/]*$"


def folder_states(spark: SparkSession, table_path: str) -> DataFrame:
    """(folder, place, state) for each folder of the table that holds files, from their listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path)
    named = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return files.groupBy(
        F.regexp_extract("_metadata.file_path", FOLDER, 1).alias("folder"),
        F.regexp_extract("path", FOLDER, 1).alias("place"),
    ).agg(F.sum(named).alias("state"))


def _folder_signatures(
    spark: SparkSession, table_path: str, places: Sequence[str], group: Sequence[str], columns: Sequence[str], null_text: str | None
) -> DataFrame:
    """Partial signatures per folder and group of the files in ``places``."""
    table = spark.read.option("basePath", table_path).parquet(*places)
    return (
        table.select(
            F.regexp_extract("_metadata.file_path", FOLDER, 1).alias("folder"),
            *cols(group),
            row_hash(table, columns, "md5", SUM_SEPARATOR, null_text).alias("_h"),
        )
        .groupBy("folder", *cols(group))
        .agg(*slice_sum_columns(F.col("_h")))
    )


def refresh_signatures(
    spark: SparkSession,
    table_path: str,
    store: str,
    group: Sequence[str],
    columns: Sequence[str],
    null_text: str | None = None,
) -> DataFrame:
    """Bring the signatures in ``store`` up to date with the Parquet table at ``table_path`` and return them.

    One row per group that has rows: the ``group`` columns, ``cnt``, the sums
    ``s1`` to ``s4`` and ``sig``, as :func:`checksums.checksum_sum` forms them
    from ``columns``.  The first call signs every folder; so does a call with
    other columns than those stored.  Folders may come, change and go.  The
    result is published after it is complete, so a stopped refresh leaves the
    earlier signatures in place.  Only the names of changed folders reach the driver.
    """
    signed = {"table": table_path, "group": list(group), "columns": list(columns), "null_text": null_text}
    states_path = f"{store}/{fresh_name('folders')}"
    states = stage(folder_states(spark, table_path), states_path)
    last = current(spark, store)
    if last is not None and last["signed"] == signed:
        unchanged = states.join(spark.read.parquet(last["folders"]), ["folder", "state"], "left_semi")
        changed = states.join(unchanged, "folder", "left_anti")
        kept = read_current(spark, store).join(unchanged.select("folder"), "folder", "left_semi")
    else:
        changed, kept = states, None
    places = [r["place"] for r in changed.select("place").collect()]
    if places:
        fresh = _folder_signatures(spark, table_path, places, group, columns, null_text)
        kept = fresh if kept is None else kept.unionByName(fresh)
    if kept is None:
        raise FileNotFoundError(f"no files under {table_path}")
    publish(spark, kept, store, folders=states_path, signed=signed)
    sums = [F.sum(s).cast("decimal(20,0)").alias(s) for s in SUM_NAMES]
    return with_signature(read_current(spark, store).groupBy(*cols(group)).agg(F.sum("cnt").alias("cnt"), *sums))
