"""Rows that hold for a period: how many hold at once, and which held at given moments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairdiff.functions.names import col, cols
from pairdiff.operators.diff import distinct_row_counts


def stretches(df: DataFrame, group: str, start: str, end: str, count: str = "rows") -> DataFrame:
    """(group, from_time, to_time, count): each group's time, cut where the number of its rows that hold changes.

    A row holds from ``start`` up to but not including ``end``.  Exact repeats
    count once; rows without group, start or end, or that end before they begin,
    are left out.  Stretches run from the group's first start to its last end
    and are as long as possible, those without any row included.

    Starts and ends of the same time cancel on every executor.  The rest is
    counted day by day, with the rows still open from earlier days added, so
    no task handles all of a large group's rows.
    """
    rows = distinct_row_counts(df, [group, start, end]).where(col(group).isNotNull() & (col(end) > col(start)))
    edges = F.array(F.struct(col(start).alias("t"), F.lit(1).alias("n")), F.struct(col(end).alias("t"), F.lit(-1).alias("n")))
    changes = (
        rows.select(col(group), F.inline(edges)).groupBy(col(group), "t").agg(F.sum("n").alias("n")).where("n != 0")
    ).withColumn("day", F.col("t").cast("date"))
    by_day = Window.partitionBy(col(group)).orderBy("day")
    days = changes.groupBy(col(group), "day").agg(F.sum("n").alias("n"), F.min("t").alias("first"))
    days = days.select(
        col(group), "day", (F.sum("n").over(by_day) - F.col("n")).alias("before"), F.lead("first").over(by_day).alias("next_first")
    )
    inside = Window.partitionBy(col(group), "day").orderBy("t")
    return (
        changes.withColumns({"so_far": F.sum("n").over(inside), "next": F.lead("t").over(inside)})
        .join(days, [group, "day"])
        .select(
            col(group),
            F.col("t").alias("from_time"),
            F.coalesce("next", "next_first").alias("to_time"),
            (F.col("before") + F.col("so_far")).alias(count),
        )
        .where("to_time IS NOT NULL")
    )


def versions_at(history: DataFrame, moments: Sequence[datetime], name: str = "moment") -> DataFrame:
    """``history`` (..., valid_from, valid_to) with a row for each moment, in ``name``, at which a version was valid.

    A version is valid from ``valid_from`` up to but not including ``valid_to``;
    null stands for always before and ever after.  The moments are compared
    where the version is read, so nothing is joined.
    """
    times = F.array(*[F.lit(m.isoformat(" ")).cast("timestamp_ntz") for m in moments])

    def valid(moment: Column) -> Column:
        begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
        return begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))

    kept = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    return history.select(F.explode(F.filter(times, valid)).alias(name), *cols(kept))
