"""Streaming keyed comparisons: diff, upsert, checksum, dedup, per-hour counts and key checks.

Each function runs its stream to the end of the available input, commits
every micro-batch under ``out_dir`` (see :mod:`pairdiff.streaming.state`)
and returns the current result as a batch DataFrame.  Calling it again with
the same ``out_dir`` resumes from the checkpoint: committed batches are
neither lost nor applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.hashing import exact_fingerprint, slice_sums
from pairdiff.functions.names import col, cols
from pairdiff.operators import checksums as K
from pairdiff.operators import diff as D
from pairdiff.sources.staging import fresh_name, latest_marker, publish, read_marker, write_marker
from pairdiff.streaming.state import committed_paths, latest_state, run_to_end


def key_state(stream: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, T.StructType]:
    """Streaming aggregate: per non-null key the smallest and largest row seen so far."""
    values = [c for c in stream.columns if c not in keys]
    row = F.struct(*values)
    agg = stream.where(D.keys_present(keys)).groupBy(*cols(keys)).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    fields = {f.name: f for f in stream.schema.fields}
    vt = T.StructType([fields[v] for v in values])
    schema = T.StructType([fields[k] for k in keys] + [T.StructField("lo", vt), T.StructField("hi", vt)])
    return agg, schema


def rows_from_state(state: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows equivalent to the streamed source for a keyed diff.

    A key's diff depends only on its smallest and largest row (equal for a
    clean key, different for a conflict), so the two rows stand in for all
    rows of the key that were streamed.
    """
    lo = state.select(*cols(keys), "lo.*")
    hi = state.select(*cols(keys), "hi.*")
    return lo.unionByName(hi).distinct().select(*columns)


def stream_table_diff(spark: SparkSession, stream: DataFrame, target: DataFrame, keys: Sequence[str], out_dir: str) -> DataFrame:
    """Diff a streamed source against a static target; the final change set is written as a table.

    Each micro-batch only commits its rows to files, so the stream keeps no
    state however many keys there are; the diff runs on the committed rows.
    Target keys never seen in the stream come out as deletes.
    """
    committed = (
        stream.writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    committed.awaitTermination()
    source = spark.read.schema(stream.schema).parquet(f"{out_dir}/rows")
    changes = D.compare(source, target, keys)
    path = publish(spark, changes, f"{out_dir}/changes")
    return spark.read.parquet(path)


def _bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols(keys)), F.lit(buckets)).cast("int")


def stream_upsert(
    spark: SparkSession,
    stream: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    buckets: int = 64,
) -> DataFrame:
    """Merge streamed rows into ``target`` as upserts, one merge per micro-batch.

    The merged table is kept as a base plus one delta per batch (merge on
    read), so a batch costs work in proportion to the batch, not the table:

    * the base, written once, is the target's distinct rows, partitioned by
      a hash bucket of the key;
    * each batch's committed state names the keys it touched, with the
      smallest and largest row streamed for each so far; their merged rows
      (the streamed row, or the distinct target rows where either side
      holds two different rows) are computed against the touched buckets of
      the base only and written as the batch's delta, under a marker for
      its batch id, so a replayed batch is not merged twice;
    * streamed rows with a null key part match nothing; each batch of them
      is committed as it is and they join the target's null-key rows, once
      per distinct row;
    * the current table is the base without any touched key, plus every
      touched key's rows from the last batch that touched it, plus the
      null-key rows.

    ``buckets`` sets how finely the base is split; a batch reads the base
    buckets its keys fall in.
    """
    aligned = D.align(stream, target, keys)
    target, keys = aligned.target, aligned.keys
    agg, schema = key_state(stream, keys)
    names = stream.columns
    bucket = _bucket_of(keys, buckets)
    base_marker = f"{out_dir}/base/_done.json"
    if read_marker(spark, base_marker) is None:
        path = f"{out_dir}/base/{fresh_name()}"
        D.upsert(target.where(F.lit(False)), target, keys).withColumn("_b", bucket).write.partitionBy("_b").parquet(path)
        write_marker(spark, base_marker, {"path": path, "buckets": buckets})
    base_info = read_marker(spark, base_marker)
    if int(base_info["buckets"]) != buckets:
        raise ValueError(f"{out_dir} was started with {base_info['buckets']} buckets, not {buckets}")
    row_schema = T.StructType([target.schema[n] for n in names])
    base_schema = T.StructType(list(row_schema.fields) + [T.StructField("_b", T.IntegerType())])
    delta_schema = T.StructType(list(base_schema.fields) + [T.StructField("_batch", T.LongType())])
    state_schema = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])

    def base(sp: SparkSession) -> DataFrame:
        return sp.read.schema(base_schema).parquet(base_info["path"])

    def merge(sp: SparkSession, batch_id: int) -> None:
        marker = f"{out_dir}/merged/_batch-{batch_id:012d}.json"
        if read_marker(sp, marker) is not None:
            return
        committed = read_marker(sp, f"{out_dir}/updates/_batch-{batch_id:012d}.json")
        state = sp.read.schema(state_schema).parquet(committed["path"]).drop("_batch")
        touched = state.select(*cols(keys))
        # At most ``buckets`` small integers: the base partitions this batch reads.
        hit = [r[0] for r in touched.select(bucket.alias("_b")).distinct().collect()]
        old = base(sp).where(F.col("_b").isin(hit)).join(touched, list(keys), "left_semi").drop("_b")
        merged = D.upsert(rows_from_state(state, keys, names), old, keys)
        path = f"{out_dir}/merged/{fresh_name(f'batch-{batch_id:012d}')}"
        merged.withColumn("_b", bucket).withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(path)
        write_marker(sp, marker, {"path": path, "batch": batch_id})

    run_to_end(agg, f"{out_dir}/updates", f"{out_dir}/checkpoint", "update", merge)
    nulls = stream.where(~D.keys_present(keys)).select(*cols(names))
    run_to_end(nulls, f"{out_dir}/null-keys", f"{out_dir}/checkpoint-null-keys", "append")
    null_paths = committed_paths(spark, f"{out_dir}/null-keys")
    null_rows = base(spark).where(~D.keys_present(keys)).select(*cols(names))
    if null_paths:
        null_schema = T.StructType(list(row_schema.fields) + [T.StructField("_batch", T.LongType())])
        streamed = spark.read.schema(null_schema).parquet(*null_paths).select(*cols(names))
        null_rows = null_rows.unionByName(streamed).distinct()
    last = latest_marker(spark, f"{out_dir}/merged", "_batch-")
    if last is None:
        return base(spark).where(D.keys_present(keys)).select(*cols(names)).unionByName(null_rows)
    upto = int(last["batch"])
    state_paths = committed_paths(spark, f"{out_dir}/updates", upto)
    touches = spark.read.schema(state_schema).parquet(*state_paths).select(*cols(keys), "_batch")
    last_touch = touches.groupBy(*cols(keys)).agg(F.max("_batch").alias("_batch"))
    deltas = spark.read.schema(delta_schema).parquet(*committed_paths(spark, f"{out_dir}/merged", upto))
    current = deltas.join(last_touch, [*keys, "_batch"], "left_semi")
    untouched = base(spark).where(D.keys_present(keys)).join(last_touch, list(keys), "left_anti")
    return untouched.select(*cols(names)).unionByName(current.select(*cols(names))).unionByName(null_rows)


def stream_checksum(
    spark: SparkSession, stream: DataFrame, cols: Sequence[str], out_dir: str, algo: str = "md5"
) -> DataFrame:
    """Running null-safe slice-sum signature of a streamed table (count, ``s1``-``s4``, ``sig``)."""
    h = K.row_hash(stream, cols, algo, K.SUM_SEPARATOR, K.SUM_NULL_MARKER)
    sums = slice_sums(F.col("_h"))
    agg = stream.select(F.lit(0).alias("_g"), h.alias("_h")).groupBy("_g").agg(
        F.count(F.lit(1)).alias("cnt"), *[s.alias(n) for s, n in zip(sums, K.SUM_NAMES)]
    )
    schema = T.StructType(
        [T.StructField("_g", T.IntegerType()), T.StructField("cnt", T.LongType())]
        + [T.StructField(n, T.DecimalType(20, 0)) for n in K.SUM_NAMES]
    )
    run_to_end(agg, f"{out_dir}/updates", f"{out_dir}/checkpoint", "update")
    state = latest_state(spark, f"{out_dir}/updates", ["_g"], schema)
    empty = spark.createDataFrame([(0,)], "_g int")
    out = empty.join(state, "_g", "left").select(
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        *[F.coalesce(F.col(n), F.lit(0).cast("decimal(20,0)")).alias(n) for n in K.SUM_NAMES],
    )
    return out.withColumn("sig", F.concat(*[F.col(n).cast("string") for n in K.SUM_NAMES]))


def _with_row_digest(stream: DataFrame) -> DataFrame:
    """Add ``_fp``, the SHA-256 of the injective row encoding: the state key for exact dedup.

    Keeping the digest instead of the row keeps the state store at 64 bytes
    per distinct row however wide the rows are.
    """
    return stream.withColumn("_fp", exact_fingerprint(stream, stream.columns))


def stream_distinct_rows(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Every distinct streamed row exactly once, written by an exactly-once file sink."""
    q = (
        _with_row_digest(stream)
        .dropDuplicates(["_fp"])
        .drop("_fp")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{out_dir}/rows")


def stream_rows_per_hour(spark: SparkSession, stream: DataFrame, time_col: str, out_dir: str) -> DataFrame:
    """Distinct rows per hour of ``time_col``; late rows count in their own hour, none are dropped."""
    time = F.col(time_col).cast("timestamp_ntz")
    # Built from its parts: truncating would go through the session's time zone.
    zero = F.lit(0)
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), zero, zero)
    distinct = _with_row_digest(stream).select(hour.alias("hour_start"), "_fp").dropDuplicates(["hour_start", "_fp"])
    agg = distinct.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"))
    schema = T.StructType([T.StructField("hour_start", T.TimestampNTZType()), T.StructField("rows", T.LongType())])
    run_to_end(agg, f"{out_dir}/updates", f"{out_dir}/checkpoint", "update")
    return latest_state(spark, f"{out_dir}/updates", ["hour_start"], schema)


def stream_key_violations(spark: SparkSession, stream: DataFrame, keys: Sequence[str], out_dir: str) -> DataFrame:
    """Keys that repeat or have a null part, from a running count per (key, row digest)."""
    fields = {f.name: f for f in stream.schema.fields}
    agg = _with_row_digest(stream).groupBy(*cols(keys), "_fp").agg(F.count(F.lit(1)).alias("_n"))
    schema = T.StructType(
        [fields[k] for k in keys] + [T.StructField("_fp", T.StringType()), T.StructField("_n", T.LongType(), False)]
    )
    run_to_end(agg, f"{out_dir}/updates", f"{out_dir}/checkpoint", "update")
    per_row = latest_state(spark, f"{out_dir}/updates", [*keys, "_fp"], schema)
    g = per_row.groupBy(*cols(keys)).agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | col(k).isNull()
    return g.where(any_null | (F.col("row_count") > 1))
