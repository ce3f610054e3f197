"""Keyed comparison jobs over the broadcast-guide database.

Each function takes a session and the folder holding both copies of the
database and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.functions.hashing import ROW_NULL_SENTINEL, key_hash, row_fingerprint
from pairdiff.jobs import catalog as C
from pairdiff.operators import diff as D
from pairdiff.operators import fingerprints as FP
from pairdiff.operators.text_changes import cosmetic_cells, null_empty_cells
from pairdiff.sources.tables import table_scan


PERSON_COLUMNS = ("nid", "strname", "dtbirth", "dtdeath", "bmale", "strdescription")


def scan_person_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's person table with the explicit column list nid, strname, strdescription."""
    return table_scan(spark, *C.source_place(data_dir, C.PERSON), ["nid", "strname", "strdescription"])


def person_rows_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.rows_to_insert(s, t, C.PERSON.keys)


def person_rows_to_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.rows_to_delete(s, t, C.PERSON.keys)


def person_rows_to_update(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.rows_to_update(s, t, C.PERSON.keys)


def person_rows_to_update_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return FP.changed_keys_by_fingerprint(s, t, C.PERSON.keys)


def person_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.table_diff(s, t, C.PERSON.keys)


def credit_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE_PERSON)
    return D.table_diff(s, t, C.SCHEDULE_PERSON.keys)


def keyword_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PROGRAMME_KEYWORD)
    return D.table_diff(s, t, C.PROGRAMME_KEYWORD.keys).select(*C.PROGRAMME_KEYWORD.keys, "op")


def person_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    a = D.align(s, t, C.PERSON.keys)
    return D.column_changes(D.compare_changes(a), C.PERSON.keys, a.types)


def person_matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    m = D.matched_rows(s, t, C.PERSON.keys)
    return m.select(key_hash(m, ["nid"], "sha1").alias("key_hash"), *PERSON_COLUMNS)


def credit_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.SCHEDULE_PERSON)
    return df.select(key_hash(df, C.SCHEDULE_PERSON.keys, "md5").alias("key_hash"), *df.columns)


def person_row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.PERSON)
    return df.select("nid", row_fingerprint(df, PERSON_COLUMNS, "sha1", "-").alias("fingerprint"))


def person_row_fingerprint_nullsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.source(spark, data_dir, C.PERSON)
    fp = row_fingerprint(df, PERSON_COLUMNS, "sha1", "-", null_text=ROW_NULL_SENTINEL)
    return df.select("nid", fp.alias("fingerprint"))


def person_row_inspect(spark: SparkSession, data_dir: str, nid: int = 100017) -> DataFrame:
    df = C.target(spark, data_dir, C.PERSON)
    return FP.row_inspect(df, F.col("nid") == F.lit(nid), ["nid", "dtdeath", "strname"], ["nid", "dtdeath"])


def person_fingerprint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return FP.fingerprint_pairs(s, t, C.PERSON.keys, PERSON_COLUMNS)


def person_unchanged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.unchanged_rows(s, t)


def person_new_or_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.new_or_changed_rows(s, t)


def person_fingerprint_blind_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return FP.fingerprint_blind_updates(s, t, C.PERSON.keys, PERSON_COLUMNS)


def person_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.apply_changes(s, t, C.PERSON.keys)


def person_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PERSON)
    return D.upsert(s, t, C.PERSON.keys)


def credit_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.key_violations(C.target(spark, data_dir, C.SCHEDULE_PERSON), C.SCHEDULE_PERSON.keys)


def keyword_keyless_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.PROGRAMME_KEYWORD)
    return D.keyless_diff(s, t)


def schedule_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    return D.diff_counts(D.classify(s, t, C.SCHEDULE.keys, include_conflicts=True)).select(
        "identical", "updated", "inserted", "deleted", "conflicted"
    )


def schedule_changes_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    ch = D.classify(s, t, C.SCHEDULE.keys, carry=["nchannelid"])
    channel = F.when(F.col("op") == D.DELETE, F.col("tgt.nchannelid")).otherwise(F.col("src.nchannelid"))
    return D.diff_counts(ch, [channel.alias("nchannelid")]).select(
        "nchannelid", "inserted", "deleted", "updated", "identical"
    )


def schedule_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    ch = D.classify(s, t, C.SCHEDULE.keys, carry=["dtstart"]).where(F.col("op").isin(*D.CHANGE_OPS))
    start = F.when(F.col("op") == D.DELETE, F.col("tgt.dtstart")).otherwise(F.col("src.dtstart"))
    return D.diff_counts(ch, [F.to_date(start).alias("day")]).select("day", "inserted", "deleted", "updated")


def schedule_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed slots per channel and broadcast day, per channel, per day and in total, for one look at a sync."""
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    ch = D.classify(s, t, C.SCHEDULE.keys, carry=["nchannelid", "dtstart"]).where(F.col("op").isin(*D.CHANGE_OPS))
    row = F.when(F.col("op") == D.DELETE, F.col("tgt")).otherwise(F.col("src"))
    return D.diff_report(ch, nchannelid=row["nchannelid"], day=F.to_date(row["dtstart"])).select(
        "grouped_by", "nchannelid", "day", "inserted", "deleted", "updated"
    )


def credit_changes_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, credits added, removed and changed.

    The per-person count is a partial aggregate, so the anchor who appears
    on a tenth of all credits is summed on every executor before the shuffle.
    """
    s, t = C.pair(spark, data_dir, C.SCHEDULE_PERSON)
    ch = D.classify(s, t, C.SCHEDULE_PERSON.keys).where(F.col("op") != D.IDENTICAL)
    return ch.groupBy("npersonid").agg(
        F.count_if(F.col("op") == D.INSERT).alias("added"),
        F.count_if(F.col("op") == D.DELETE).alias("removed"),
        F.count_if(F.col("op") == D.UPDATE).alias("changed"),
    )


def person_cosmetic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = person_column_changes(spark, data_dir)
    return cosmetic_cells(cells.where(F.col("column_name").isin("strname", "strdescription")))


def person_null_empty_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_empty_cells(person_column_changes(spark, data_dir))


def late_modified_rows(df: DataFrame, time_col: str, cutoff: datetime, keep) -> DataFrame:
    """Distinct rows modified strictly after ``cutoff``, with whole seconds late."""
    cut = stored_time(cutoff)
    late = df.where(F.col(time_col) > cut).select(*keep).distinct()
    seconds = _clock_seconds(F.col(time_col)) - _clock_seconds(cut)
    return late.select(*keep, F.floor(seconds).cast("bigint").alias("seconds_late"))


def stored_time(time: datetime) -> Column:
    """A time without zone as a column, free of the session's and the machine's time zone."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def _clock_seconds(time: Column) -> Column:
    """Seconds since 1970 by the clock time as stored, in no time zone."""
    whole = F.unix_date(time.cast("date")).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return whole + F.extract(F.lit("SECOND"), time)


def schedule_late_modified_rows(spark: SparkSession, data_dir: str, export_time: datetime = C.EXPORT_TIME) -> DataFrame:
    df = C.source(spark, data_dir, C.SCHEDULE)
    return late_modified_rows(df, "dtmodified", export_time, list(df.columns)).select(
        "nscheduleid", "nchannelid", "dtmodified", "seconds_late"
    )


def incremental_changes(source: DataFrame, target: DataFrame, keys, time_col: str, since: datetime) -> DataFrame:
    """Classify only keys with a source row modified after ``since``: insert, update or identical.

    The candidate keys are found with a filter that Parquet pushes into the
    scan; the diff then runs on candidate keys only (a semi join on both
    sides), so its cost follows the size of the increment.
    """
    keys = D.check_keys(keys)
    cand = source.where(F.col(time_col) > stored_time(since)).select(*keys).distinct()
    s = source.join(cand, list(keys), "left_semi")
    t = target.join(cand, list(keys), "left_semi")
    ch = D.compare(s, t, keys)
    return ch.where(F.col("op") != D.DELETE).select(*keys, "op")


def schedule_incremental_changes(spark: SparkSession, data_dir: str, since: datetime = C.LAST_SYNC_TIME) -> DataFrame:
    s, t = C.pair(spark, data_dir, C.SCHEDULE)
    return incremental_changes(s, t, C.SCHEDULE.keys, "dtmodified", since)


def person_change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range of a million person ids: inserted, deleted, updated and identical keys.

    Shows where drift between the copies concentrates, to choose ranges for
    a partial sync or a closer look.  Ranges are labelled as in the bucket
    checksums (sign, id padded to twelve digits, first seven characters).
    """
    from pairdiff.operators.checksums import bucket_label

    s, t = C.pair(spark, data_dir, C.PERSON)
    ch = D.classify(s, t, C.PERSON.keys)
    return D.diff_counts(ch, [bucket_label(F.col("nid"), 12, 7).alias("bucket")]).select(
        "bucket", "inserted", "deleted", "updated", "identical"
    )
