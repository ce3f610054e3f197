"""Approximate jobs stay within their stated error bounds; the Bloom filter never reports a present key."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairdiff.jobs import catalog as C
from pairdiff.jobs import estimates
from pairdiff.jobs.keyed import schedule_diff_summary
from pairdiff.operators import diff as D
from pairdiff.operators.sketches import absent_keys_bloom, key_sample


def test_approx_key_count_within_five_percent(spark, sf001):
    got = {r["table_name"]: r["approx_keys"] for r in estimates.approx_key_count(spark, sf001).collect()}
    for e in C.ENTITIES:
        for name, df in ((e.source_table, C.source(spark, sf001, e)), (e.target_table, C.target(spark, sf001, e))):
            exact = df.where(D.keys_present(e.keys)).select(*e.keys).distinct().count()
            assert abs(got[name] - exact) <= 0.05 * exact


def test_estimated_change_counts_within_bounds(spark, sf001):
    est = estimates.schedule_estimated_change_counts(spark, sf001).first()
    exact = schedule_diff_summary(spark, sf001).first()
    for e, x in (("est_inserted", "inserted"), ("est_deleted", "deleted"), ("est_updated", "updated")):
        assert abs(est[e] - exact[x]) <= max(0.1 * exact[x], 50)
    assert est["sample_keys"] > 0


def test_change_estimates_stay_within_bounds_for_sixty_samples(spark, sf001):
    s, t = C.pair(spark, sf001, C.SCHEDULE)
    changes = D.classify(s, t, C.SCHEDULE.keys, include_conflicts=True).cache()
    exact = D.diff_counts(changes).first()
    samples = [D.diff_counts(key_sample(changes, C.SCHEDULE.keys, 0.7, seed)) for seed in range(60)]
    for sample in reduce(DataFrame.unionAll, samples).collect():
        for count in ("inserted", "deleted", "updated"):
            assert abs(sample[count] / 0.7 - exact[count]) <= max(0.1 * exact[count], 50)
    changes.unpersist()


def test_bloom_reports_only_absent_keys_and_almost_all_of_them(spark, sf001):
    s, t = C.pair(spark, sf001, C.PERSON)
    got = {r["nid"] for r in estimates.person_bloom_absent_keys(spark, sf001).collect()}
    exact = {r["nid"] for r in D.rows_to_delete(t, s, ["nid"]).collect()}
    assert got <= exact
    assert len(got) >= 0.99 * len(exact)


def test_bloom_with_a_tiny_filter_still_never_lies(spark):
    s = spark.range(0, 3000).select(F.col("id").alias("k"))
    t = spark.range(0, 3000, 2).select(F.col("id").alias("k"))
    got = {r["k"] for r in absent_keys_bloom(s, t, ["k"], expected_keys=10, bits_per_key=1, num_hashes=2).collect()}
    assert got <= set(range(1, 3000, 2))


def test_approx_key_count_ignores_null_parts_and_repeats(spark):
    from pairdiff.operators import sketches as X

    rows = [(i % 40, f"k{i % 7}", "v") for i in range(400)] + [(None, "k1", "v"), (3, None, "v"), (None, None, "v")]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    exact = len({(a, b) for a, b, _ in rows if a is not None and b is not None})
    got = df.agg(X.approx_key_count(df, ["a", "b"]).alias("n")).first()["n"]
    assert abs(got - exact) <= 0.05 * exact
    single = df.agg(X.approx_key_count(df, ["b"]).alias("n")).first()["n"]
    assert round(single) == 7
