"""Structured Streaming building blocks for comparisons whose source arrives as files.

Pattern used by every streaming job here:

1. The source table is read with ``readStream`` (new files are picked up as
   they land; ``maxFilesPerTrigger`` bounds a micro-batch).
2. A stateful aggregation keeps one small row per group in Spark's state
   store - per key the ``min`` and ``max`` of the row, per hour a count, for
   the whole table a checksum.  Exact repeats collapse in the state, across
   batches too.
3. In ``update`` mode each micro-batch emits only the groups it changed.
   ``foreachBatch`` writes them, tagged with the batch id, to a fresh folder
   and then drops a marker for that batch id.  A batch replayed after a
   failure writes a new attempt and its marker is skipped if one already
   exists, so no batch is ever applied twice; the checkpoint makes a
   restart resume where the last committed batch ended.
4. The current result is the newest version of every group across all
   committed batches (``max_by`` over the batch id), computed as an
   ordinary batch aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.names import cols
from pairdiff.sources.staging import _hadoop, fresh_name, read_marker, write_marker
from pairdiff.sources.tables import table_path


def read_stream(
    spark: SparkSession,
    location: str,
    table: str | None,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table``: its own folder, or ``<table>.parquet`` files in ``location``.

    With ``table=None`` every Parquet file landing in ``location`` is read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if table is None:
        return reader.parquet(location)
    path = table_path(location, table)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)


def batch_writer(out_dir: str, after: Callable[[SparkSession, int], None] | None = None):
    """A ``foreachBatch`` function that writes each batch's rows once, tagged with ``_batch``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{out_dir}/_batch-{batch_id:012d}.json"
        if read_marker(spark, marker) is None:
            path = f"{out_dir}/{fresh_name(f'batch-{batch_id:012d}')}"
            batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(path)
            write_marker(spark, marker, {"path": path, "batch": batch_id})
        if after is not None:
            after(spark, batch_id)

    return write


def run_to_end(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "update", after=None) -> None:
    """Run the stream over everything available now, committing each batch under ``out_dir``."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_writer(out_dir, after))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def committed_paths(spark: SparkSession, out_dir: str, upto: int | None = None) -> list[str]:
    """Folders of committed batches (those with a marker), in batch order."""
    p, fs = _hadoop(spark, out_dir)
    if not fs.exists(p):
        return []
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith("_batch-") and st.getPath().getName().endswith(".json")
    )
    out = []
    for n in names:
        m = read_marker(spark, f"{out_dir}/{n}")
        if m and (upto is None or int(m["batch"]) <= upto):
            out.append(m["path"])
    return out


def latest_state(spark: SparkSession, out_dir: str, groups: Sequence[str], schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The newest committed version of every group (``max_by`` over the batch id)."""
    paths = committed_paths(spark, out_dir, upto)
    if not paths:
        return spark.createDataFrame([], schema)
    updates = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])).parquet(
        *paths
    )
    values = [c for c in schema.fieldNames() if c not in groups]
    if not values:
        return updates.select(*cols(groups)).distinct()
    latest = updates.groupBy(*cols(groups)).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*cols(groups), *[F.col("_v")[v].alias(v) for v in values])
