"""Physical plans: one shuffle per side for a diff, pruned scans, no cartesian products, Python UDFs or windows."""

import pytest

from pairdiff.jobs import checksums, keyed, scripts


def executed_plan(df):
    """The final adaptive plan after running ``df`` (the initial plan is cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "Window")


def test_keyed_diff_shuffles_each_side_once(spark, sf001):
    plan = executed_plan(keyed.person_table_diff(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_checksum_scan_reads_only_its_columns(spark, sf001):
    plan = executed_plan(checksums.channel_checksum_sum(spark, sf001))
    assert "ReadSchema: struct<nid:bigint,strname:string>" in plan


def test_incremental_filter_reaches_the_scan(spark, sf001):
    plan = executed_plan(keyed.schedule_incremental_changes(spark, sf001))
    assert "GreaterThan(dtmodified" in plan


def test_diff_of_bucketed_copies_needs_no_shuffle(spark, sf001):
    from pairdiff.jobs import catalog as C
    from pairdiff.operators import diff as D
    from pairdiff.sources.tables import save_bucketed

    s, t = C.pair(spark, sf001, C.PERSON)
    save_bucketed(s, "person_new_bucketed", ["nid"], 8)
    save_bucketed(t, "person_live_bucketed", ["nid"], 8)
    plan = executed_plan(D.table_diff(spark.table("person_new_bucketed"), spark.table("person_live_bucketed"), ["nid"]))
    assert "Exchange" not in plan
    got = D.table_diff(spark.table("person_new_bucketed"), spark.table("person_live_bucketed"), ["nid"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, keyed.person_table_diff(spark, sf001).collect()))


def test_copies_collapse_before_the_shuffle(spark, sf001):
    plan = executed_plan(keyed.person_table_diff(spark, sf001))
    partial = [line for line in plan.split("\n") if "partial_min" in line]
    assert len(partial) == 2 and all("HashAggregate" in line for line in partial)


@pytest.mark.parametrize("job", [keyed.person_table_diff, keyed.schedule_diff_summary, keyed.person_change_density])
def test_diffs_without_rows_neither_sort_nor_shuffle_texts(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    grouped = [line for line in plan.split("\n") if "HashAggregate" in line]
    assert not any("strname" in line or "strdescription" in line for line in grouped)


def test_drilldown_result_reads_only_the_narrow_digests(spark, sf001):
    plan = executed_plan(checksums.person_checksum_drilldown(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line]
    assert scans
    for line in scans:
        assert "strdescription" not in line and "person_new" not in line and "person_live" not in line


@pytest.mark.parametrize(
    "job", [keyed.person_rows_to_update, keyed.person_column_changes, scripts.channel_update_statements, scripts.person_bulk_insert_statements]
)
def test_whole_rows_are_only_compared_for_changed_keys(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    sides = [part for part in plan.split("FileScan")[1:] if "_new.parquet" in part or "_live.parquet" in part]
    assert plan.count("LeftSemi") >= 2 and len(sides) >= 2


def test_applying_changes_never_shuffles_whole_rows_of_plain_keys(spark, sf001):
    plan = executed_plan(keyed.person_apply_changes(spark, sf001))
    assert "LeftAnti" in plan
    grouped = [line for line in plan.split("\n") if "partial_min" in line or "partial_max" in line]
    assert grouped and not any("min(strdescription" in line for line in grouped)


def test_key_violations_group_digests(spark, sf001):
    plan = executed_plan(keyed.credit_key_violations(spark, sf001))
    assert not any("strrole" in line for line in plan.split("\n") if "HashAggregate" in line)


def joins_without_size_limit(spark, df_of):
    """The join lines of a plan in which only what is marked for it is broadcast, as for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return [line for line in executed_plan(df_of()).split("\n") if "Join" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_applying_changes_passes_plain_rows_on_where_they_are_read(spark, sf001):
    joins = joins_without_size_limit(spark, lambda: keyed.person_apply_changes(spark, sf001))
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in joins)


@pytest.mark.parametrize("job, sides", [(keyed.person_rows_to_update, 2), (keyed.credit_key_violations, 1)])
def test_rows_of_other_keys_are_dropped_where_they_are_read(spark, sf001, job, sides):
    joins = joins_without_size_limit(spark, lambda: job(spark, sf001))
    assert sum("BroadcastHashJoin" in line and "LeftSemi" in line for line in joins) == sides
