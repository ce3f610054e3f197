"""Jobs for the people who publish the guide: what a sync changes for viewers, and how it read before."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairdiff.functions.names import cols
from pairdiff.jobs import catalog as C
from pairdiff.jobs.keyed import stored_time
from pairdiff.operators import diff as D
from pairdiff.operators.periods import stretches, versions_at
from pairdiff.sources.staging import current, new_run_dir, publish, read_current


def slots_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule slots that must be published again after a sync, with the reasons.

    A slot is listed when its own row, its channel, one of its credits, a
    person credited in it or a keyword of its programme changed.  Every side
    is reduced to distinct ids before it meets the slots, so a person on a
    tenth of all credits or a channel with an eighth of all slots costs no
    more than others.
    """

    def changed(e: C.Entity) -> DataFrame:
        return D.classify(*C.pair(spark, data_dir, e), e.keys).where(F.col("op") != D.IDENTICAL).select(*e.keys)

    people = changed(C.PERSON).withColumnRenamed("nid", "npersonid")
    credits = C.source(spark, data_dir, C.SCHEDULE_PERSON).select("nscheduleid", "npersonid").distinct()
    reasons = {
        "slot_changed": changed(C.SCHEDULE),
        "channel_changed": changed(C.CHANNEL).withColumnRenamed("nid", "nchannelid"),
        "credits_changed": changed(C.SCHEDULE_PERSON).select("nscheduleid"),
        "people_changed": credits.join(people, "npersonid", "left_semi").select("nscheduleid"),
        "keywords_changed": changed(C.PROGRAMME_KEYWORD).select("nprogrammeid"),
    }
    slots = C.source(spark, data_dir, C.SCHEDULE).select("nscheduleid", "nchannelid", "nprogrammeid").distinct()
    for flag, ids in reasons.items():
        slots = slots.join(ids.distinct().withColumn(flag, F.lit(True)), ids.columns[0], "left")
    slots = slots.select("nscheduleid", *[F.coalesce(f, F.lit(False)).alias(f) for f in reasons])
    return slots.where(" OR ".join(reasons))


def merge_into_history(history: DataFrame, export: DataFrame, sync_time: datetime) -> DataFrame:
    """``history`` (the export's columns, valid_from, valid_to) after loading one more export.

    An open row that the export still has stays open, any other is closed at
    ``sync_time``, and export rows without an open version open one.  Rows
    are the same if all values are, null equal to null.
    """
    names = cols(export.columns)
    still_open = history.where("valid_to IS NULL").select(*names, "valid_from", F.lit(True).alias("_old"), F.lit(False).alias("_new"))
    incoming = export.select(
        *names, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(False).alias("_old"), F.lit(True).alias("_new")
    )
    merged = (
        still_open.unionByName(incoming)
        .groupBy(*names)
        .agg(F.max("valid_from").alias("valid_from"), F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    )
    now = stored_time(sync_time)
    versions = merged.select(
        *names,
        F.when(F.col("_old"), F.col("valid_from")).otherwise(now).alias("valid_from"),
        F.when(~F.col("_new"), now).alias("valid_to"),
    )
    return versions.unionByName(history.where("valid_to IS NOT NULL"))


def schedule_history_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sync_time: datetime = C.EXPORT_TIME
) -> DataFrame:
    """Merge the schedule export into the dated history kept under ``out_dir`` and return it.

    The first load starts the history from the live copy, whose rows have an
    unknown start.  Each load writes a new version of the table; loading the
    same export again changes nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "schedule-history")
    export, live = C.pair(spark, data_dir, C.SCHEDULE)
    unknown = F.lit(None).cast("timestamp_ntz")
    if current(spark, out_dir) is None:
        history = live.select(*cols(export.columns)).distinct().withColumns({"valid_from": unknown, "valid_to": unknown})
    else:
        history = read_current(spark, out_dir)
    publish(spark, merge_into_history(history, export, sync_time), out_dir)
    return read_current(spark, out_dir)


def schedule_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which a channel's exported guide has no slot, or several at once."""
    slots = C.source(spark, data_dir, C.SCHEDULE)
    return stretches(slots, "nchannelid", "dtstart", "dtend", "slots").where("slots != 1")


#: The last second before the sync, and the sync itself.
AROUND_SYNC = (datetime(2026, 12, 20, 1, 59, 59), C.EXPORT_TIME)


def credits_as_of(spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AROUND_SYNC) -> DataFrame:
    """Who was to appear in which slot, on which channel and when, as the guide stood at some moments."""
    slots = versions_at(schedule_history_load(spark, data_dir), moments)
    credits = C.source(spark, data_dir, C.SCHEDULE_PERSON).distinct().select("nscheduleid", "npersonid", "ntype")
    return slots.join(credits, "nscheduleid").select(
        "moment", "nscheduleid", "npersonid", "ntype", "nchannelid", "nprogrammeid", "dtstart", "dtend"
    )
