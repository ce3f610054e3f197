"""Edge cases of the keyed diff, hashes, checksums and statements on small hand-built tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pairdiff.functions.hashing import row_fingerprint
from pairdiff.functions.literals import literal_columns
from pairdiff.operators import checksums as K
from pairdiff.operators import diff as D
from pairdiff.operators import statements as S
from pairdiff.sources.tables import SchemaMismatchError

SCHEMA = "k int, a string, b string"


def ops(df, keys=("k",)):
    return {tuple(r[k] for k in keys): (r["op"], list(r["changed"])) for r in df.collect()}


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_moved_null_is_an_update_and_fingerprints(spark):
    s = frame(spark, [(1, None, "x")])
    t = frame(spark, [(1, "x", None)])
    assert ops(D.table_diff(s, t, ["k"])) == {(1,): ("update", ["a", "b"])}
    plain = [row_fingerprint(d, ["k", "a", "b"]) for d in (s, t)]
    assert s.select(plain[0]).first()[0] == t.select(plain[1]).first()[0]
    safe = [row_fingerprint(d, ["k", "a", "b"], null_text="#~NULL~#") for d in (s, t)]
    assert s.select(safe[0]).first()[0] != t.select(safe[1]).first()[0]


def test_moved_separator_is_an_update(spark):
    s = frame(spark, [(1, "a-b", "c")])
    t = frame(spark, [(1, "a", "b-c")])
    assert ops(D.table_diff(s, t, ["k"])) == {(1,): ("update", ["a", "b"])}


def test_composite_key_rows_do_not_collide(spark):
    s = frame(spark, [(1, "a-b", "c"), (2, "a", "b-c")])
    t = frame(spark, [], SCHEMA)
    got = D.table_diff(s.select("a", "b", "k"), t.select("a", "b", "k"), ["a", "b"]).collect()
    assert sorted(r["op"] for r in got) == ["insert", "insert"]


@pytest.mark.parametrize("n, batches", [(0, 0), (1, 1), (200, 1), (201, 2), (401, 3)])
def test_bulk_insert_batches_are_never_empty(spark, n, batches):
    rows = spark.range(n).select(F.col("id").cast("int").alias("k"), F.lit("x").alias("a"), F.lit(None).cast("string").alias("b"))
    out = S.bulk_insert_statements(rows.repartition(1), "t", ["k"], 200).collect()
    assert len(out) == batches
    assert sum(r["batch_rows"] for r in out) == n
    assert all(1 <= r["batch_rows"] <= 200 for r in out)
    for r in out:
        assert r["statement"].startswith("INSERT INTO `t`(`k`,`a`,`b`) VALUES\n(")
        assert r["statement"].endswith(");")
        assert r["statement"].count("\n") == r["batch_rows"]


def test_bulk_insert_spread_over_partitions_covers_each_row_once(spark):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.col("id").cast("string").alias("a")).repartition(7, "k")
    out = S.bulk_insert_statements(rows, "t", ["k"], 200).collect()
    tuples = [line.rstrip(",;") for r in out for line in r["statement"].split("\n")[1:]]
    assert sorted(tuples) == sorted(f"({i},'{i}')" for i in range(1000))
    assert all(1 <= r["batch_rows"] <= 200 for r in out)


def test_single_row_inserts_have_no_bulk_header(spark):
    rows = frame(spark, [(1, "x", None), (2, "y", "z")])
    out = sorted(r["statement"] for r in S.insert_statements(rows, "t").collect())
    assert out == [
        "INSERT INTO `t` SET `k`=1,`a`='x',`b`=NULL;",
        "INSERT INTO `t` SET `k`=2,`a`='y',`b`='z';",
    ]


def test_update_filters_on_old_unique_value(spark):
    s = frame(spark, [(1, "new", "x")])
    t = frame(spark, [(1, "old", "x")])
    a = D.align(s, t, ["k"])
    st = S.update_statements(D.compare_aligned(a), "t", ["k"], a.types, unique=["a"]).first()["statement"]
    assert st == "UPDATE `t` SET `a`='new' WHERE `k`=1 AND `a`='old';"


def test_update_filters_null_unique_with_is_null(spark):
    s = frame(spark, [(1, None, "y")])
    t = frame(spark, [(1, None, "x")])
    a = D.align(s, t, ["k"])
    st = S.update_statements(D.compare_aligned(a), "t", ["k"], a.types, unique=["a"]).first()["statement"]
    assert st == "UPDATE `t` SET `b`='y' WHERE `k`=1 AND `a` IS NULL;"


def test_empty_keys_fail(spark):
    s = frame(spark, [(1, "a", "b")])
    with pytest.raises(ValueError):
        D.table_diff(s, s, [])


def test_binary_values_compare_all_bytes(spark):
    s = spark.createDataFrame([(1, bytearray(b"a\x00b"))], "k int, v binary")
    t = spark.createDataFrame([(1, bytearray(b"a\x00c"))], "k int, v binary")
    assert ops(D.table_diff(s, t, ["k"])) == {(1,): ("update", ["v"])}
    assert literal_columns(s).first()["v"] == "X'610062'"


def test_awkward_column_names_are_backticked(spark):
    schema = "`order` int, `a.b` string, op string"
    s = spark.createDataFrame([(1, "x", "y")], schema)
    t = spark.createDataFrame([(1, "x", "z")], schema)
    a = D.align(s, t, ["order"])
    ch = D.compare_aligned(a)
    assert [(r["op"], list(r["changed"])) for r in ch.collect()] == [("update", ["op"])]
    st = S.update_statements(ch, "t", ["order"], a.types).first()["statement"]
    assert st == "UPDATE `t` SET `op`='y' WHERE `order`=1;"


def test_string_keys_match_by_exact_bytes(spark):
    s = spark.createDataFrame([("abc", 1)], "k string, v int")
    t = spark.createDataFrame([("ABC", 1)], "k string, v int")
    assert sorted(op for op, _ in ops(D.table_diff(s, t, ["k"])).values()) == ["delete", "insert"]


def test_xor_of_one_row_is_its_md5(spark):
    s = frame(spark, [(1, "x", None)])
    got = K.checksum_xor(s, ["k", "a", "b"], bitmap_cols=["a", "b"]).first()
    assert got["cnt"] == 1
    assert got["crc"] == hashlib.md5(b"1#x#01").hexdigest()


def test_fingerprint_pairs_only_pair_shared_keys(spark):
    from pairdiff.operators.fingerprints import fingerprint_pairs

    s = frame(spark, [(1, "a", "b"), (2, "a", "b"), (3, "a", "b")])
    t = frame(spark, [(2, "a", "b"), (3, "a", "c"), (4, "a", "b")])
    got = fingerprint_pairs(s, t, ["k"], ["k", "a", "b"]).collect()
    assert sorted(r["k"] for r in got) == [2, 3]


def test_bucket_labels(spark):
    df = spark.createDataFrame([(-5,), (5,), (999999,), (1000000,)], "k long")
    got = [r[0] for r in df.select(K.bucket_label(F.col("k"), pad=9, prefix_len=4)).collect()]
    assert got == ["-000", "+000", "+000", "+001"]
    long_key = spark.createDataFrame([(1234567890123,)], "k long")
    assert long_key.select(K.bucket_label(F.col("k"), pad=12, prefix_len=7)).first()[0] == "+123456"


def test_checksum_of_empty_table_is_zero(spark):
    empty = frame(spark, [], SCHEMA)
    got = K.checksum_sum(empty, ["k", "a"]).first()
    assert got["cnt"] == 0
    assert [int(got[n]) for n in K.SUM_NAMES] == [0, 0, 0, 0]
    assert got["sig"] == "0000"


def test_both_null_is_identical_and_null_differs_from_empty(spark):
    s = frame(spark, [(1, None, None), (2, "", "x")])
    t = frame(spark, [(1, None, None), (2, None, "x")])
    assert ops(D.table_diff(s, t, ["k"])) == {(1,): ("identical", []), (2,): ("update", ["a"])}


def test_all_key_table(spark):
    s = spark.createDataFrame([(740044, 37), (740044, 42), (740044, 560)], "p long, kw long")
    t = spark.createDataFrame([(740044, 37)], "p long, kw long")
    got = ops(D.table_diff(s, t, ["p", "kw"]), ("p", "kw"))
    assert sorted(op for op, _ in got.values()) == ["identical", "insert", "insert"]


def test_column_order_does_not_matter(spark):
    s = frame(spark, [(1, "x", "y")])
    t = spark.createDataFrame([("y", 1, "x")], "b string, k int, a string")
    assert ops(D.table_diff(s, t, ["k"])) == {(1,): ("identical", [])}


def test_extra_target_column_is_ignored(spark):
    s = spark.createDataFrame([(1, "x")], "k int, a string")
    t = frame(spark, [(1, "x", "extra")])
    assert ops(D.table_diff(s, t, ["k"])) == {(1,): ("identical", [])}


def test_missing_target_column_fails_naming_it(spark):
    s = frame(spark, [(1, "x", "y")])
    t = spark.createDataFrame([(1, "x")], "k int, a string")
    with pytest.raises(SchemaMismatchError, match="b"):
        D.table_diff(s, t, ["k"])


def test_conflicting_key_is_left_out_and_kept_by_apply(spark):
    s = frame(spark, [(1, "a", "x"), (2, "b", "x")])
    t = frame(spark, [(1, "a", "x"), (1, "z", "x"), (3, "c", "x")])
    assert ops(D.table_diff(s, t, ["k"])) == {(2,): ("insert", []), (3,): ("delete", [])}
    applied = sorted(tuple(r) for r in D.apply_changes(s, t, ["k"]).collect())
    assert applied == [(1, "a", "x"), (1, "z", "x"), (2, "b", "x")]


def test_literals_escape_mysql_specials(spark):
    # Made-up text with every character MySQL needs escaped.
    s = spark.createDataFrame([("a\\b\x00c\nd\re'f\"g\x1ah\tî",)], "v string")
    assert literal_columns(s).first()["v"] == "'a\\\\b\\0c\\nd\\re\\'f\\\"g\\Zh\tî'"


KEY_FILTER_SOURCE = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d"), (4, "e"), (None, "n"), (6, "f")]
KEY_FILTER_TARGET = [(1, "a"), (2, "x"), (3, "c"), (5, "g"), (6, "f"), (6, "h"), (6, "h"), (None, "m")]


@pytest.mark.parametrize("bits", [64, D.FILTER_BITS])
def test_apply_changes_is_exact_when_keys_share_filter_bits(spark, monkeypatch, bits):
    monkeypatch.setattr(D, "FILTER_BITS", bits)
    s, t = (spark.createDataFrame(rows, "k bigint, v string") for rows in (KEY_FILTER_SOURCE, KEY_FILTER_TARGET))
    got = sorted(map(tuple, D.apply_changes(s, t, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a"), (2, "b"), (3, "c"), (4, "e"), (6, "f"), (6, "h"), (None, "n")], key=str)


@pytest.mark.parametrize("bits", [64, D.FILTER_BITS])
def test_changes_and_violations_are_exact_when_keys_share_filter_bits(spark, monkeypatch, bits):
    monkeypatch.setattr(D, "FILTER_BITS", bits)
    s, t = (spark.createDataFrame(rows, "k bigint, v string") for rows in (KEY_FILTER_SOURCE, KEY_FILTER_TARGET))
    changes = D.compare_changes(D.align(s, t, ["k"])).select("k", "op").collect()
    assert sorted(map(tuple, changes)) == [(2, "update"), (4, "insert"), (5, "delete")]
    violations = D.key_violations(s, ["k"]).collect()
    assert sorted(map(tuple, violations), key=str) == [(1, 2, 1), (3, 2, 2), (None, 1, 1)]
