"""Streaming jobs over the broadcast-guide database.

The export's files are read as a stream; each job runs to the end of the
available files and returns the final result.  ``out_dir`` holds the
checkpoint and committed batches: pass the same folder again to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairdiff.jobs import catalog as C
from pairdiff.jobs.checksums import SCHEDULE_SUM_COLUMNS
from pairdiff.sources.staging import new_run_dir
from pairdiff.streaming import keyed as S
from pairdiff.streaming.state import read_stream


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    return read_stream(spark, data_dir, table, schema, max_files)


def schedule_stream_table_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream-diff")
    stream = _stream(spark, data_dir, C.SCHEDULE.source_table)
    diff = S.stream_table_diff(spark, stream, C.target(spark, data_dir, C.SCHEDULE), C.SCHEDULE.keys, out_dir)
    return diff.select("nscheduleid", "op", "changed")


def schedule_stream_checksum(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream-checksum")
    stream = _stream(spark, data_dir, C.SCHEDULE.source_table)
    return S.stream_checksum(spark, stream, SCHEDULE_SUM_COLUMNS, out_dir)


def schedule_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream-upsert")
    stream = _stream(spark, data_dir, C.SCHEDULE.source_table)
    return S.stream_upsert(spark, stream, C.target(spark, data_dir, C.SCHEDULE), C.SCHEDULE.keys, out_dir)


def schedule_stream_modified_per_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream-hourly")
    stream = _stream(spark, data_dir, C.SCHEDULE.source_table)
    return S.stream_rows_per_hour(spark, stream, "dtmodified", out_dir)


def person_stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream-dedup")
    return S.stream_distinct_rows(spark, _stream(spark, data_dir, C.PERSON.source_table), out_dir)


def credit_stream_key_violations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream-key-violations")
    stream = _stream(spark, data_dir, C.SCHEDULE_PERSON.target_table)
    return S.stream_key_violations(spark, stream, C.SCHEDULE_PERSON.keys, out_dir)
