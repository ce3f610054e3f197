"""Applying changes keeps the target's own columns; clean tables have exactly the declared ones."""

from pyspark.sql import functions as F

from pairdiff.functions.hashing import slice_sums
from pairdiff.jobs import checksums, guide
from pairdiff.operators import diff as D
from pairdiff.operators.sketches import absent_keys_bloom

from .helpers import rows_of


def sides(spark):
    source = spark.createDataFrame([(1, "a"), (2, "new"), (3, "c"), (5, "x")], "k int, v string")
    target = spark.createDataFrame(
        [("n1", 1, "a"), ("n2", 2, "old"), ("n4", 4, "gone"), ("p", 5, "x"), ("q", 5, "y")], "note string, k int, v string"
    )
    return source, target


SYNCED = [("n1", 1, "a"), ("n2", 2, "new"), ("p", 5, "x"), ("q", 5, "y"), (None, 3, "c")]


def test_live_only_columns_survive_apply_and_upsert(spark):
    source, target = sides(spark)
    got = D.apply_changes(source, target, ["k"])
    assert got.columns == target.columns
    assert {tuple(r) for r in got.collect()} == set(SYNCED)
    assert {tuple(r) for r in D.upsert(source, target, ["k"]).collect()} == {*SYNCED, ("n4", 4, "gone")}


def test_slice_sums_are_exact_above_a_double(spark):
    df = spark.range(3_000_000).select(F.lit("ffffffff" * 4).alias("h"))
    assert int(df.agg(*slice_sums(F.col("h"))).first()[0]) == 3_000_000 * 0xFFFFFFFF


def test_absent_keys_with_a_filter_of_many_blocks(spark):
    source, target = (spark.range(0, 60_000, k).select(F.col("id").alias("k")) for k in (1, 2))
    got = {r["k"] for r in absent_keys_bloom(source, target, ["k"], expected_keys=30_000).collect()}
    assert got <= set(range(1, 60_000, 2)) and len(got) > 29_800


def test_server_queries_come_with_the_digits_of_the_checksums(spark, sf001):
    rows = {(r["signature"], r["bucket"]): r for r in checksums.mysql_digest_parity(spark, sf001).collect()}
    assert rows["channel_sum", None]["sig"] == checksums.channel_checksum_sum(spark, sf001).first()["sig"]
    assert rows["channel_xor", None]["sig"] == checksums.channel_checksum_xor(spark, sf001).first()["crc"]
    assert all(r["sig"] and r["mysql_query"].startswith("SELECT ") for r in rows.values())


def test_history_holds_both_copies_and_loads_once(spark, sf001, tmp_path):
    new, live = (spark.read.parquet(f"{sf001}/schedule_{x}.parquet") for x in ("new", "live"))
    first = guide.schedule_history_load(spark, sf001, str(tmp_path))
    assert rows_of(first.where("valid_to IS NULL").select(*new.columns)) == rows_of(new.distinct())
    assert rows_of(first.where("valid_from IS NULL").select(*new.columns)) == rows_of(live.select(*new.columns).distinct())
    assert rows_of(guide.schedule_history_load(spark, sf001, str(tmp_path))) == rows_of(first)
