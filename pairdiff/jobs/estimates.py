"""Approximate sizing jobs: distinct keys, sampled change counts, Bloom-filtered absent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.jobs import catalog as C
from pairdiff.operators import sketches as X
from pairdiff.plans.database import union_all


def approx_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative error target) of distinct keys per table, in one job."""
    frames = []
    for e in C.ENTITIES:
        for name, df in ((e.source_table, C.source(spark, data_dir, e)), (e.target_table, C.target(spark, data_dir, e))):
            frames.append(
                df.agg(X.approx_key_count(df, e.keys).cast("double").alias("approx_keys")).select(
                    F.lit(name).alias("table_name"), "approx_keys"
                )
            )
    return union_all(frames)


def schedule_estimated_change_counts(spark: SparkSession, data_dir: str, fraction: float = 0.7) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    return X.estimate_changes(s, t, C.SCHEDULE.keys, fraction)


def person_bloom_absent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export person keys certainly absent from the live copy, moving only a Bloom filter of live keys.

    The filter is sized from a HyperLogLog estimate of the live key count
    (one number reaches the driver), padded by 10% for the estimate's error.
    """
    s, t = C.pair(spark, data_dir, C.PERSON)
    est = t.agg(X.approx_key_count(t, C.PERSON.keys).alias("n")).first()["n"]
    return X.absent_keys_bloom(s, t, C.PERSON.keys, expected_keys=int((est or 0) * 1.1) + 1)
