"""Jobs whose results are written tables or need Python-side checks."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from pairdiff.jobs import keyed
from pairdiff.operators.fingerprints import fingerprint_blind_updates
from pairdiff.sources.tables import SchemaMismatchError, table_scan


def fold(v):
    return unicodedata.normalize("NFC", v).strip().casefold()


def test_cosmetic_changes_are_exactly_the_folded_equal_cells(spark, sf001):
    cells = keyed.person_column_changes(spark, sf001).where(F.col("column_name").isin("strname", "strdescription"))
    want = sorted(
        (r["nid"], r["column_name"], r["old_value"], r["new_value"])
        for r in cells.collect()
        if r["old_value"] is not None and r["new_value"] is not None and fold(r["old_value"]) == fold(r["new_value"])
    )
    got = sorted(tuple(r) for r in keyed.person_cosmetic_changes(spark, sf001).collect())
    assert got == want and got


def test_blind_updates_are_found(spark):
    s = spark.createDataFrame([(1, None, "x"), (2, "a-b", "c"), (3, "p", "q")], "k int, a string, b string")
    t = spark.createDataFrame([(1, "x", None), (2, "a", "b-c"), (3, "p", "r")], "k int, a string, b string")
    got = sorted(r["k"] for r in fingerprint_blind_updates(s, t, ["k"], ["k", "a", "b"]).collect())
    assert got == [1, 2]


def test_table_scan_fails_naming_a_missing_column(spark, sf001):
    with pytest.raises(SchemaMismatchError, match="NoSuchColumn"):
        table_scan(spark, sf001, "person_new", ["nid", "NoSuchColumn"])
    df = table_scan(spark, sf001, "person_new", ["NID", "strName"])
    assert df.columns == ["NID", "strName"]
