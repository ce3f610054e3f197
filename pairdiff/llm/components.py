"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairdiff.sources.staging import new_run_dir, stage


def _to_minimum(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Reattach neighbours of every node ``u`` to the smallest of them and ``u``."""
    low = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    joined = edges.join(low, "u")
    if keep_larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return joined.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
        low.select("u", F.col("low").alias("v"))
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b); the label is the component's smallest node.

    Large-star and small-star steps alternate until the edges stop changing,
    so every node ends one hop from its label.  Each round is written to the
    session's shared work folder, which keeps the lineage short.
    """
    spark = edges.sparkSession
    base = new_run_dir(spark, "components")
    state, seen, turn = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), None, 0
    while True:
        state = stage(state.where("u != v").distinct(), f"{base}/{turn}")
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen, turn = mark, turn + 1
        both = state.union(state.select("v", "u"))
        large = _to_minimum(both, keep_larger=True).where("u != v").distinct()
        state = _to_minimum(large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), keep_larger=False)
    return state.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        state.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )
