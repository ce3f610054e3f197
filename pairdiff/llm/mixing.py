"""Mix sources to target weights: a token budget spread over a tree, then filled from seeded epochs.

The budget flows from the root of a tree (by default domain, language,
source) to its leaves by weight.  A node that can't use its share, because its
documents would repeat too often, leaves the rest to its siblings; only what a
whole subtree can't use goes to the siblings of its parent.  Each leaf is then
read in a seeded order: whole epochs first, then the start of one more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairdiff.sources.staging import new_run_dir, stage

TREE = ("domain", "lang", "source")


#: The bulk feed and everything else; English gets half of each, other nodes share by size.
BULK_SOURCE = "src0"
SHARES = {("bulk",): 0.3, ("bulk", "en"): 0.5, ("curated", "en"): 0.5}


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with their domain: the bulk feed or the curated sources."""
    bulk = F.coalesce(F.col("source") == BULK_SOURCE, F.lit(False))
    return docs.withColumn("domain", F.when(bulk, "bulk").otherwise("curated"))


def _join(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join where all columns are equal, null equal to null, with one copy of them in the result."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    on = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
    return left.join(renamed, on).drop(*[f"_{c}" for c in columns])


def _weight(path: Sequence[str], shares: Mapping[tuple[str, ...], float], smoothing: float) -> Column:
    """Share of the parent: the listed one, else a part of what the listed ones leave, by tokens to a power."""
    listed = F.lit(None).cast("double")
    for node, share in shares.items():
        if len(node) == len(path):
            is_node = reduce(lambda a, b: a & b, (F.col(c) == v for c, v in zip(path, node)))
            listed = F.when(is_node, F.lit(float(share))).otherwise(listed)
    siblings = Window.partitionBy(*path[:-1]) if len(path) > 1 else Window.partitionBy(F.lit(0))
    size = F.when(listed.isNull(), F.pow("tokens", F.lit(smoothing))).otherwise(0.0)
    left = F.greatest(1 - F.coalesce(F.sum(listed).over(siblings), F.lit(0.0)), F.lit(0.0))
    return F.coalesce(listed, left * size / F.sum(size).over(siblings))


def leaf_budgets(
    leaves: DataFrame,
    budget: float,
    tree: Sequence[str] = TREE,
    shares: Mapping[tuple[str, ...], float] | None = None,
    smoothing: float = 0.7,
    max_epochs: int = 4,
) -> DataFrame:
    """``leaves`` (tree columns, tokens) with ``budget``, the tokens to take from each leaf.

    ``shares`` gives nodes, named by their path, a share of their parent.
    Siblings share a budget in proportion to weight.  A leaf holds at most
    ``max_epochs`` times its tokens, or nothing without weight, and a node what
    its children hold; what full ones leave is divided among the others.
    """
    levels: list[DataFrame] = []
    for depth in range(len(tree), 0, -1):
        path = list(tree[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
        nodes = nodes.withColumn("weight", _weight(path, shares or {}, smoothing))
        if levels:
            nodes = _join(nodes, levels[-1].groupBy(*path).agg(F.sum("most").alias("room")), path)
        else:
            nodes = nodes.withColumn("room", F.col("tokens") * float(max_epochs))
        levels.append(nodes.withColumn("most", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)).drop("room"))
    given = None
    for depth, nodes in enumerate(reversed(levels), start=1):
        path = list(tree[:depth])
        nodes = nodes.withColumn("total", F.lit(float(budget))) if given is None else _join(nodes, given, path[:-1])
        siblings = Window.partitionBy(*path[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        ratio = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf")))
        order = siblings.orderBy("ratio", *path)
        # With the nodes before one full, each of the rest would get ``level`` a unit of weight.
        nodes = (
            nodes.withColumn("ratio", ratio)
            .withColumn("full", F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
            .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.when(F.col("open") > 0, (F.col("total") - F.col("full")) / F.col("open")))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(siblings))
        )
        share = F.when(F.col("weight") > 0, F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")))
        given = nodes.select(*path, "tokens", F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)).alias("total"))
        if depth < len(tree):
            given = given.drop("tokens")
    return given.withColumnRenamed("total", "budget")


def _cut(rows: DataFrame, tree: Sequence[str], digit: Column) -> DataFrame:
    """Per leaf, the digit at which the running sum of tokens passes ``rest``, and what is left before it."""
    sums = rows.groupBy(*tree, "rest", digit.alias("cut")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*tree).orderBy("cut"))
    return (
        sums.withColumn("upto", upto)
        .where("upto > rest")
        .groupBy(*tree)
        .agg(F.min(F.struct("cut", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest"))).alias("c"))
        .select(*tree, "c.*")
    )


def mix_sources(
    docs: DataFrame,
    budget: float | None = None,
    tree: Sequence[str] = TREE,
    shares: Mapping[tuple[str, ...], float] | None = None,
    smoothing: float = 0.7,
    max_epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """``docs`` (doc_id, text, tree columns, ...) mixed to a budget of tokens, with ``tokens`` and ``epoch``.

    Tokens are white-space words.  ``budget`` defaults to all tokens of
    ``docs``.  A document comes once for each epoch that takes it; a leaf's
    last epoch ends before the document that would exceed its budget.  Equal
    rows are taken together.  Rows without words are never taken; null is a
    value like any other in the tree's columns.
    """
    spark = docs.sparkSession
    base = new_run_dir(spark, "mixing")
    tokens = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    row = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sizes = stage(docs.select(*tree, tokens.cast("long").alias("tokens"), row.alias("row")).where("tokens > 0"), f"{base}/sizes")
    leaves = stage(sizes.groupBy(*tree).agg(F.sum("tokens").alias("tokens")), f"{base}/leaves")
    if budget is None:
        budget = sizes.agg(F.sum("tokens")).first()[0] or 0
    plan = stage(
        leaf_budgets(leaves, budget, tree, shares, smoothing, max_epochs)
        .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
        .drop("tokens"),
        f"{base}/plan",
    )
    # Where a row stands in its leaf's last epoch: a 63-bit number, whose first two bytes narrow the search.
    place = F.shiftrightunsigned(F.xxhash64("row", "epochs"), 1)
    first, second = F.shiftright("place", 55), F.shiftright("place", 47)
    rows = _join(sizes, plan, tree).withColumn("place", place)
    for k, digits in enumerate((first, second)):
        cut = stage(_cut(rows, tree, digits), f"{base}/cut-{k}")
        rows = _join(rows.drop("rest"), cut, tree).where(digits == F.col("cut")).drop("cut")
    upto = F.sum("tokens").over(Window.partitionBy(*tree).orderBy("place"))
    ends = rows.withColumn("upto", upto).where("upto > rest").groupBy(*tree).agg(F.min("place").alias("end"))
    plan = stage(_join(plan.drop("rest", "budget"), ends, tree), f"{base}/ends")
    return (
        _join(docs.withColumn("tokens", tokens.cast("long")).withColumn("row", row).where("tokens > 0"), plan, tree)
        .withColumn("place", place)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs"))))
        .where("epoch < epochs OR place < end")
        .drop("row", "place", "epochs", "end")
    )


def document_mix(spark, data_dir: str) -> DataFrame:
    """The mix of all documents: which are taken, in which epoch, with their place in the tree."""
    docs = with_domain(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix_sources(docs, shares=SHARES).select("doc_id", *TREE, "tokens", "epoch")
