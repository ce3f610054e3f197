"""Laws of the keyed diff, apply, upsert and checksums on generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairdiff.operators import checksums as K
from pairdiff.operators import diff as D

SCHEMA = "k int, a string, b int"

# Small value ranges so that repeats, conflicts, nulls and empty strings all occur.
rows_st = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 6)),
        st.one_of(st.none(), st.sampled_from(["", "x", "X", "x ", "é", "é"])),
        st.one_of(st.none(), st.integers(0, 2)),
    ),
    max_size=14,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def counts(df):
    return Counter(r["op"] for r in df.collect())


def conflict_keys(rows):
    by = {}
    for r in set(rows):
        if r[0] is not None:
            by.setdefault(r[0], set()).add(r)
    return {k for k, v in by.items() if len(v) > 1}


@SETTINGS
@given(rows_st, rows_st)
def test_counts_and_swap_laws(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    fwd = counts(D.compare(s, t, ["k"], include_conflicts=True))
    back = counts(D.compare(t, s, ["k"], include_conflicts=True))
    assert fwd["insert"] == back["delete"] and fwd["delete"] == back["insert"]
    assert fwd["update"] == back["update"] and fwd["identical"] == back["identical"]
    bad = conflict_keys(src) | conflict_keys(tgt)
    src_keys = {r[0] for r in src if r[0] is not None} - bad
    tgt_keys = {r[0] for r in tgt if r[0] is not None} - bad
    assert fwd["identical"] + fwd["update"] + fwd["insert"] == len(src_keys)
    assert fwd["identical"] + fwd["update"] + fwd["delete"] == len(tgt_keys)
    assert fwd["conflict"] == len(bad)


@SETTINGS
@given(rows_st)
def test_table_against_itself_is_identical(spark, rows):
    s = spark.createDataFrame(rows, SCHEMA)
    got = counts(D.table_diff(s, s, ["k"]))
    assert set(got) <= {"identical"}


@SETTINGS
@given(rows_st, rows_st)
def test_apply_yields_source_outside_conflicts(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    applied = D.apply_changes(s, t, ["k"])
    bad = conflict_keys(src) | conflict_keys(tgt)
    got = Counter(tuple(r) for r in applied.collect())
    assert all(v == 1 for v in got.values())
    outside = {r for r in got if r[0] is None or r[0] not in bad}
    want = {r for r in set(src) if r[0] is None or r[0] not in bad}
    assert outside == want
    again = counts(D.compare(s, applied, ["k"]))
    assert set(again) <= {"identical"}


@SETTINGS
@given(rows_st, rows_st)
def test_upsert_keeps_every_target_key(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    merged = [tuple(r) for r in D.upsert(s, t, ["k"]).collect()]
    bad = conflict_keys(src) | conflict_keys(tgt)
    assert len(merged) == len(set(merged))
    assert {r[0] for r in tgt if r[0] is not None} <= {r[0] for r in merged if r[0] is not None}
    for r in set(src):
        if r[0] is not None and r[0] not in bad:
            assert r in merged


@SETTINGS
@given(rows_st, rows_st)
def test_keyless_diff_balances_row_counts(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    got = D.keyless_diff(s, t).agg(F.sum(F.col("src_copies") - F.col("tgt_copies"))).first()[0] or 0
    assert got == len(src) - len(tgt)


@SETTINGS
@given(rows_st)
def test_checksums_ignore_order_and_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    cols = ["k", "a", "b"]
    assert K.checksum_sum(df, cols).first() == K.checksum_sum(shuffled, cols).first()
    assert K.checksum_xor(df, cols, ["a", "b"]).first() == K.checksum_xor(shuffled, cols, ["a", "b"]).first()
    assert K.table_signature(df).first() == K.table_signature(shuffled).first()


def _brute_drilldown(src, tgt):
    """Keys whose multiset of rows differs, with per-side row counts (0 for the null key)."""
    cs, ct = Counter(src), Counter(tgt)
    keys = {r[0] for r in set(cs) | set(ct) if cs[r] != ct[r]}

    def n(rows, k):
        return 0 if k is None else sum(1 for r in rows if r[0] == k)

    return {(k, n(src, k), n(tgt, k)) for k in keys}


@SETTINGS
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 2_000_000)), st.sampled_from([None, "", "a"]), st.integers(0, 1)), max_size=14),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 2_000_000)), st.sampled_from([None, "", "a"]), st.integers(0, 1)), max_size=14),
)
def test_drilldown_matches_brute_force(spark, src, tgt):
    s = spark.createDataFrame(src, "k bigint, a string, b int")
    t = spark.createDataFrame(tgt, "k bigint, a string, b int")
    got = {tuple(r) for r in K.drilldown(s, t, "k", levels=(7, 10)).collect()}
    assert got == _brute_drilldown(src, tgt)


def test_drilldown_hot_key_with_many_rows(spark):
    # One key carries most rows: many distinct rows and repeats, one copy count changed.
    hot = [(7, f"v{i % 50}", i % 3) for i in range(600)]
    other = [(k, "x", 1) for k in range(100, 140)]
    src = hot + other
    tgt = hot[:-1] + other[:-1] + [(None, "n", 0)]
    s = spark.createDataFrame(src, "k bigint, a string, b int")
    t = spark.createDataFrame(tgt, "k bigint, a string, b int")
    got = {tuple(r) for r in K.drilldown(s, t, "k").collect()}
    assert got == _brute_drilldown(src, tgt)
    assert got == {(7, 600, 599), (139, 1, 0), (None, 0, 0)}
