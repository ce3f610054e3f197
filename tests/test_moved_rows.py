"""Deletes matched with inserts of the same content."""

import pytest

from pairdiff.operators.moved_rows import moved_rows
from pairdiff.operators.numbering import numbered

SCHEMA = "id int, a string, op string"


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_row_is_used_once(spark):
    live = [(1, "x", None), (2, "x", None), (2, "x", None), (3, None, ""), (4, "", None), (5, "torn", None), (5, "TORN", None), (9, "same", None)]
    new = [(30, "x", None), (20, "x", None), (10, "x", None), (11, None, ""), (12, None, None), (13, "torn", None), (9, "same", None), (None, "", None)]
    source, target = spark.createDataFrame(new, SCHEMA), spark.createDataFrame(live, SCHEMA)
    assert pairs(moved_rows(source, target, ["id"], carry=["a"])) == [(1, 10, "x"), (2, 20, "x"), (3, 11, None)]
    assert pairs(moved_rows(target, source, ["id"])) == [(10, 1), (11, 3), (20, 2)]


def test_a_content_that_a_third_of_all_rows_share(spark):
    live = [(i, "same" if i % 3 else str(i), None) for i in range(900)]
    new = [(i + 5000, a, None) for i, a, _ in live[::2]]
    got = pairs(moved_rows(spark.createDataFrame(new, SCHEMA).repartition(7), spark.createDataFrame(live, SCHEMA), ["id"]))
    hot_old, hot_new = [i for i, a, _ in live if a == "same"], [i for i, a, _ in new if a == "same"]
    assert got == sorted([*zip(hot_old, hot_new), *((i, i + 5000) for i in range(0, 900, 6))])


def test_numbers_follow_the_order_across_ranges(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS g", "1000 - id AS v").repartition(9)
    assert [r.v for r in numbered(rows, ["v"]).orderBy("seq").collect()] == list(range(1, 1001))
    for g, n in ((0, 2), (1, 1)):
        got = numbered(rows, ["v"], within=["g"]).where(f"g = {g}").orderBy("seq").collect()
        assert [(r.seq, r.v) for r in got] == [(i + 1, n + 2 * i) for i in range(500)]


def test_all_key_tables_have_no_content(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError, match="no content"):
        moved_rows(df, df, ["id"])
