"""Updates of a unique column in an order that never repeats a value on the way.

A row can only take a value that no other row holds at that moment, so its update
waits for the one that frees the value.  Values are unique, so each update waits
for one other at most: updates form chains, which run from their free end, and
rings, in which rows pass their values on in a circle.  A ring is opened at its
smallest key: that row first takes a value that neither table uses, and its own
new value last.

How far each update stands from the end of its chain is found by doubling: in
every pass each row looks twice as far ahead as before, so that a chain of a
million updates takes twenty passes over the unfinished rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairdiff.functions.literals import assignment, key_condition, quote_ident, sql_literal
from pairdiff.functions.names import col, cols
from pairdiff.operators.diff import align, check_keys, keys_present
from pairdiff.operators.numbering import numbered
from pairdiff.sources.staging import new_run_dir, stage

#: Temporary values begin with more of these than any value of either table.
MARK = "~"


def _steps_ahead(links: DataFrame, folder: str) -> DataFrame:
    """(key, ahead, steps, low) of ``links`` (key, ahead): how many links follow each key's own.

    ``ahead`` is null at the end, except in rings, where all have the smallest
    key as ``low``.
    """
    running = stage(links.withColumns({"steps": F.when(F.col("ahead").isNull(), 0).otherwise(1).cast("bigint"), "low": F.col("key")}), f"{folder}/0")
    turn, seen = 0, None
    while True:
        # In chains some row finishes in each pass; rings are done once no smallest key changes any more.
        mark = running.where("ahead IS NOT NULL").agg(F.count("*"), F.sum(F.xxhash64("key", "low").cast("decimal(38,0)"))).first()
        if not mark[0] or mark == seen:
            return running
        seen, turn = mark, turn + 1
        next_one = running.select(F.col("key").alias("ahead"), F.col("ahead").alias("_ahead"), F.col("steps").alias("_steps"), F.col("low").alias("_low"))
        going = running.where("ahead IS NOT NULL").join(next_one, "ahead")
        going = going.select("key", F.col("_ahead").alias("ahead"), (F.col("steps") + F.col("_steps")).alias("steps"), F.least("low", "_low").alias("low"))
        running = stage(running.where("ahead IS NULL").unionByName(going), f"{folder}/{turn}")


def ordered_updates(source: DataFrame, target: DataFrame, keys: Sequence[str], column: str, table: str) -> DataFrame:
    """(seq, keys, column, statement): the updates that give ``column`` its source values, in replay order.

    Counted are keys of both tables; rows that only the target has are deleted
    beforehand, those that only the source has are inserted afterwards.  After
    every step the column is free of repeats.  Each row gets one update, and one
    row of a ring two.  ``statement`` also filters on the value held just
    before.  Nulls may repeat, as in a unique index.  A value that stands on
    several keys of a table, or a key with several values, is an error.
    """
    keys = check_keys(keys)
    a = align(source, target, keys)
    if column not in a.values or a.types[column].typeName() != "string":
        raise ValueError(f"{column} must be a text column outside the key")
    folder = new_run_dir(source.sparkSession, "unique")
    sides = []
    for df, name in ((a.source, "new"), (a.target, "old")):
        sides.append(df.where(keys_present(keys)).select(F.struct(*cols(keys)).alias("key"), col(column).alias(name)).distinct())
    both = sides[0].join(sides[1], "key")
    pairs = stage(both, f"{folder}/pairs")
    for values in ("new", "old"):
        for group in ("key", values):
            torn = pairs.where(F.col(group).isNotNull()).groupBy(group).count().where("count > 1").first()
            if torn:
                raise ValueError(f"{column} is not unique: {group} {torn[0]!r} occurs {torn[1]} times")
    marks = F.length(F.regexp_extract("v", f"^{MARK}*", 0))
    used = sides[0].select(F.col("new").alias("v")).union(sides[1].select("old")).agg(F.max(marks)).first()[0] or 0

    updates = pairs.where(~F.col("new").eqNullSafe(F.col("old")))
    frees = updates.select(F.col("old").alias("new"), F.col("key").alias("ahead"))
    links = stage(updates.join(frees, "new", "left").select("key", "ahead"), f"{folder}/links")
    found = _steps_ahead(links, f"{folder}/rings")
    ring = found.where("ahead IS NOT NULL").select("key", "low")
    # The row that waits for the smallest key goes first in its ring.
    opened = links.join(ring, "key", "left").select("key", F.when(~F.col("ahead").eqNullSafe(F.col("low")), F.col("ahead")).alias("ahead"))
    order = _steps_ahead(opened, f"{folder}/chains").select("key", F.col("steps").alias("_turn"))

    spare = F.concat_ws(MARK, F.lit(MARK * used), *[F.col("key")[k].cast("string") for k in keys])
    first = ring.where("key = low").select("key", F.lit(True).alias("in_ring"))
    steps = updates.join(order, "key").join(first, "key", "left")
    last = steps.select("key", "_turn", F.when(F.col("in_ring"), spare).otherwise(F.col("old")).alias("held"), F.col("new").alias("value"))
    moved_aside = steps.where("in_ring").select("key", F.lit(-1).cast("bigint").alias("_turn"), F.col("old").alias("held"), spare.alias("value"))
    in_order = numbered(last.unionByName(moved_aside), ["_turn", "key"])
    text = a.types[column]
    where = [key_condition(k, sql_literal(F.col("key")[k], a.types[k])) for k in keys]
    where.append(key_condition(column, sql_literal(F.col("held"), text), F.col("held").isNull()))
    statement = F.concat(
        F.lit(f"UPDATE {quote_ident(table)} SET "), assignment(column, sql_literal(F.col("value"), text)), F.lit(" WHERE "), F.concat_ws(" AND ", *where), F.lit(";")
    )
    return in_order.select("seq", *[F.col("key")[k].alias(k) for k in keys], F.col("value").alias(column), statement.alias("statement"))
