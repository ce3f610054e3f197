"""Differences recovered from sketches, against plain set differences."""

import random

import pytest
from pyspark.sql import functions as F

from pairdiff.operators import difference_sketch as S
from pairdiff.sources.staging import new_run_dir

SCHEMA = "side int, b string, h0 double"


def digests(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    return rows.select(F.xxhash64("v").alias("h0"), F.xxhash64("v", F.lit(1)).alias("h1"))


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("only", [(0, 0), (1, 0), (3, 2500)])
@pytest.mark.parametrize("expected", [None, 1])
def test_all_differences_are_found(spark, only, expected):
    """An expected number that is far too small costs passes, not results."""
    common = range(4000)
    source = digests(spark, [*common, *range(10_000, 10_000 + only[0])])
    target = digests(spark, [*common, *range(20_000, 20_000 + only[1])])
    got = as_set(S.differing_digests(source, target, new_run_dir(spark, "sketch-test"), expected))
    s, t = as_set(source), as_set(target)
    assert got == {(1, *r) for r in s - t} | {(-1, *r) for r in t - s}


def test_the_estimate_follows_the_differences(spark):
    base = range(20_000)
    whole = digests(spark, base)
    for n in (0, 40, 6000):
        estimate = S.estimated_differences(whole, digests(spark, base[n:]))
        assert n / 2 <= estimate <= 2 * n


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    rng = random.Random(3)
    values = [None, "", "x", "X", "x ", "é", "é", "N"]
    rows = [(rng.choice([None, 0, 1]), rng.choice(values), rng.choice([None, 0.5, 2.0])) for _ in range(120)]
    a, b = rows[:70], rows[50:]
    source, target = (spark.createDataFrame(r, SCHEMA).withColumnRenamed("side", "cell") for r in (a, b))
    got = as_set(S.row_changes(source, target))
    assert got == {("source", *r) for r in set(a) - set(b)} | {("target", *r) for r in set(b) - set(a)}
    assert S.row_changes(source, source).isEmpty()


def test_a_crowded_bin_says_so(spark):
    table = S.sketch(digests(spark, range(3 * S.BIN_CELLS)), F.lit(0), S.BIN_CELLS).toArrow()
    done, _ = S.solve_bin(table, S.BIN_CELLS)
    assert not done
