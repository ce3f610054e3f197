"""Streaming jobs give the batch result whatever the file order and batch split, and resume without double counting."""

import os
import tempfile

from pyspark.sql import functions as F

from pairdiff.jobs import catalog as C
from pairdiff.jobs.checksums import SCHEDULE_SUM_COLUMNS
from pairdiff.operators import checksums as K
from pairdiff.operators import diff as D
from pairdiff.sources.staging import new_run_dir
from pairdiff.streaming import keyed as S
from pairdiff.streaming.state import read_stream

from .helpers import rows_of


def split_table(spark, df, parts, seed):
    """Write ``df`` as ``parts`` files in shuffled order under a new folder; return the folder and file names."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = os.path.join(folder, "staging")
    df.orderBy(F.rand(seed)).repartition(parts).write.parquet(staging)
    files = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    return staging, files


def feed(staging, files, dest):
    os.makedirs(dest, exist_ok=True)
    for name in files:
        os.replace(os.path.join(staging, name), os.path.join(dest, name))


def test_stream_diff_matches_batch_diff_across_restarts(spark, sf001):
    src = C.source(spark, sf001, C.SCHEDULE)
    tgt = C.target(spark, sf001, C.SCHEDULE)
    staging, files = split_table(spark, src, 6, seed=7)
    incoming = os.path.join(os.path.dirname(staging), "incoming")
    out = new_run_dir(spark, "stream-test")
    feed(staging, files[:3], incoming)
    S.stream_table_diff(spark, read_stream(spark, incoming, None, src.schema, 1).select(*src.columns), tgt, C.SCHEDULE.keys, out)
    feed(staging, files[3:], incoming)
    got = S.stream_table_diff(spark, read_stream(spark, incoming, None, src.schema, 2).select(*src.columns), tgt, C.SCHEDULE.keys, out)
    want = D.compare(src, tgt, C.SCHEDULE.keys)
    assert rows_of(got.select("nscheduleid", "op", "changed")) == rows_of(want.select("nscheduleid", "op", "changed"))


def test_stream_checksum_counts_each_row_once_after_restart(spark, sf001):
    src = C.source(spark, sf001, C.SCHEDULE)
    staging, files = split_table(spark, src, 4, seed=3)
    incoming = os.path.join(os.path.dirname(staging), "incoming")
    out = new_run_dir(spark, "stream-checksum-test")
    feed(staging, files[:2], incoming)
    S.stream_checksum(spark, read_stream(spark, incoming, None, src.schema, 1), SCHEDULE_SUM_COLUMNS, out)
    S.stream_checksum(spark, read_stream(spark, incoming, None, src.schema, 1), SCHEDULE_SUM_COLUMNS, out)
    feed(staging, files[2:], incoming)
    got = S.stream_checksum(spark, read_stream(spark, incoming, None, src.schema, 1), SCHEDULE_SUM_COLUMNS, out).first()
    want = K.checksum_sum(src, SCHEDULE_SUM_COLUMNS, "md5", K.SUM_SEPARATOR, K.SUM_NULL_MARKER).first()
    assert tuple(got) == tuple(want)


def test_stream_upsert_and_dedup_match_batch(spark, sf001):
    src = C.source(spark, sf001, C.SCHEDULE)
    tgt = C.target(spark, sf001, C.SCHEDULE)
    staging, files = split_table(spark, src, 3, seed=11)
    incoming = os.path.join(os.path.dirname(staging), "incoming")
    feed(staging, files, incoming)
    stream = read_stream(spark, incoming, None, src.schema, 1).select(*src.columns)
    merged = S.stream_upsert(spark, stream, tgt, C.SCHEDULE.keys, new_run_dir(spark, "stream-upsert-test"))
    assert rows_of(merged) == rows_of(D.upsert(src, tgt, C.SCHEDULE.keys))
    distinct = S.stream_distinct_rows(spark, read_stream(spark, incoming, None, src.schema, 1), new_run_dir(spark, "dedup"))
    assert rows_of(distinct) == rows_of(src.distinct())


def test_stream_key_violations_match_batch(spark, sf001):
    live = C.target(spark, sf001, C.SCHEDULE_PERSON)
    staging, files = split_table(spark, live, 3, seed=5)
    incoming = os.path.join(os.path.dirname(staging), "incoming")
    feed(staging, files, incoming)
    stream = read_stream(spark, incoming, None, live.schema, 1).select(*live.columns)
    got = S.stream_key_violations(spark, stream, C.SCHEDULE_PERSON.keys, new_run_dir(spark, "kv"))
    assert rows_of(got) == rows_of(D.key_violations(live, C.SCHEDULE_PERSON.keys))


def test_stream_upsert_over_many_batches_and_a_restart(spark):
    schema = "k bigint, a string, b int"
    target = spark.createDataFrame(
        [(1, "t1", 0), (2, "t2", 0), (2, "t2", 0), (3, "t3a", 0), (3, "t3b", 0), (None, "tn", 0), (9, "t9", 0)],
        schema,
    )
    # Each inner list is one streamed file: a key updated again later, a key that turns into a
    # conflict in a later batch, a key only in the stream, a null key and a key meeting a target conflict.
    files = [
        [(1, "s1", 1), (5, "s5", 1)],
        [(2, "s2", 1), (None, "sn", 1)],
        [(5, "s5", 1), (6, "s6", 1), (3, "s3", 1)],
        [(6, "s6-other", 1), (1, "s1", 1)],
        [(7, "s7", 1), (7, "s7", 1)],
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, incoming = os.path.join(folder, "staging"), os.path.join(folder, "incoming")
    names = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(staging, str(i)))
        part = next(p for p in os.listdir(os.path.join(staging, str(i))) if p.endswith(".parquet"))
        names.append((os.path.join(staging, str(i), part), f"{i:02d}.parquet"))
    os.makedirs(incoming)
    out = new_run_dir(spark, "stream-upsert-batches")
    struct = spark.createDataFrame([], schema).schema

    def run(upto):
        for src_path, name in names[:upto]:
            if not os.path.exists(os.path.join(incoming, name)):
                os.replace(src_path, os.path.join(incoming, name))
        return S.stream_upsert(spark, read_stream(spark, incoming, None, struct, 1), target, ["k"], out, buckets=4)

    run(2)
    got = run(5)
    streamed = spark.createDataFrame([r for rows in files for r in rows], schema)
    assert rows_of(got) == rows_of(D.upsert(streamed, target, ["k"]))
    assert rows_of(run(5)) == rows_of(got)
