"""Stored signatures follow the files that changed and read no others."""

from pyspark.sql import functions as F

from pairdiff.operators import stored_signatures as S


def signed(spark, table, store):
    return {tuple(r) for r in S.refresh_signatures(spark, table, store, ["g"], ["id", "t"], "#NULL#").collect()}


def test_only_changed_folders_are_read(spark, tmp_path, monkeypatch):
    rows = spark.range(300).select("id", (F.col("id") % 4).alias("g"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("t"))
    part = F.when(F.col("id") % 5 > 0, F.concat(F.lit("a:"), F.col("id") % 5))
    table, store = str(tmp_path / "table"), str(tmp_path / "store")
    rows.withColumn("part", part).write.partitionBy("part").parquet(table)
    read = []
    sign = S._folder_signatures

    def spy(spark, path, places, *rest):
        read.append(len(places))
        return sign(spark, path, places, *rest)

    monkeypatch.setattr(S, "_folder_signatures", spy)
    first = signed(spark, table, store)
    assert first == signed(spark, table, store) and read == [5]
    # One more folder, then one more file in it: each time that folder alone is read.
    for n in (1, 2):
        rows.where(f"id < {10 * n}").withColumn("part", F.lit("late")).write.mode("append").partitionBy("part").parquet(table)
        assert signed(spark, table, store) == signed(spark, table, str(tmp_path / f"afresh-{n}")) != first
    assert read == [5, 1, 6, 1, 6]
