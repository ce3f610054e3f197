"""Numbers for sorted rows without sorting any group, or the table, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairdiff.functions.names import cols
from pairdiff.sources.staging import new_run_dir, stage


def numbered(df: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """``df`` with a column ``name`` that counts from 1 in the given order, afresh for each value of ``within``.

    Rows are sorted into ranges, which may cut a large group anywhere.  A row's
    number is its place in its range after all rows of the group in earlier
    ranges, of which one count each is kept.  ``within`` columns hold no nulls.
    """
    spark = df.sparkSession
    ranges = df.repartitionByRange(*cols(within), *cols(order)).withColumn("_range", F.spark_partition_id())
    ranges = stage(ranges, new_run_dir(spark, "numbered"))
    group = Window.partitionBy(*cols(within)) if within else Window.partitionBy(F.lit(0))
    counts = ranges.groupBy("_range", *cols(within)).agg(F.count("*").alias("_n"))
    before = counts.select(
        "_range", *cols(within), (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before")
    ).where("_before > 0")
    place = F.row_number().over(Window.partitionBy("_range", *cols(within)).orderBy(*cols(order)))
    return (
        ranges.withColumn("_place", place)
        .join(before, ["_range", *within], "left")
        .select(*cols(df.columns), (F.col("_place") + F.coalesce("_before", F.lit(0))).alias(name))
    )
