"""Differences between two distant tables from a summary that grows with the changes.

Each side folds its distinct rows into the cells of an invertible Bloom lookup
table.  A row's 128-bit digest enters three cells, which keep a count, the XOR
and the sums of what came in.  Taking one side's cells from the other's cancels
every common row.  A cell left with one row gives that row's digest away; taken
out of its other cells, it lays further rows bare, until nothing is left.

The table comes in bins of fixed size, so that every bin is solved by one task
and their number follows the number of changes, which a first, small table of
fixed size estimates.  A bin that holds too many rows doesn't empty; its rows
then go into more bins.  So either all differences are found or the search
goes on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairdiff.functions.names import cols
from pairdiff.operators.diff import align, row_digest
from pairdiff.sources.staging import new_run_dir, stage

HASHES = 3
#: Cells for each hash of a bin, and the differences meant for one: half of what usually can be solved.
BIN_CELLS, BIN_DIFFERENCES = 512, 640
#: The estimate sorts rows into levels, each with half the rows of the one before.
LEVELS, LEVEL_CELLS = 40, 64
SUMS = ("s0", "s1", "s2", "s3")
FOUND = "bin bigint, solved boolean, side int, h0 bigint, h1 bigint"


def _slices(h0: Column, h1: Column) -> list[Column]:
    """A digest as four unsigned numbers of 32 bits."""
    low = F.lit(0xFFFFFFFF)
    return [part for h in (h0, h1) for part in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]


def sketch(digests: DataFrame, bin_of: Column, cells: int) -> DataFrame:
    """(bin, cell, n, x0, x1, s0..s3): the cells that any of the ``digests`` (h0, h1) enters."""
    places = [F.shiftrightunsigned("h1", 21 * i).bitwiseAND(F.lit((1 << 21) - 1)) % cells + cells * i for i in range(HASHES)]
    rows = digests.select(bin_of.cast("bigint").alias("bin"), "h0", "h1", F.explode(F.array(*places)).alias("cell"))
    return rows.groupBy("bin", "cell").agg(
        F.count("*").alias("n"),
        F.bit_xor("h0").alias("x0"),
        F.bit_xor("h1").alias("x1"),
        *[F.sum(part).alias(name) for name, part in zip(SUMS, _slices(F.col("h0"), F.col("h1")))],
    )


def solve_bin(table: pa.Table, cells: int) -> tuple[bool, list[tuple[int, int, int]]]:
    """Whether a bin empties, and its rows: 1 or -1 for the side, and the digest.

    A cell's count of one may hide several rows of both sides; then its sums
    don't match its XOR.
    """
    size = HASHES * cells
    n, x0, x1, *sums = (np.zeros(size, dtype=np.int64) for _ in range(3 + len(SUMS)))
    at = table["cell"].to_numpy()
    for values, name in zip((n, x0, x1, *sums), ("n", "x0", "x1", *SUMS)):
        values[at] = table[name].to_numpy()
    n, x0, x1, *sums = (values.tolist() for values in (n, x0, x1, *sums))
    found, open_cells = [], [int(c) for c in at]
    while open_cells:
        cell = open_cells.pop()
        side, h0, h1 = n[cell], x0[cell], x1[cell]
        if side not in (1, -1):
            continue
        parts = [h & 0xFFFFFFFF if low else (h >> 32) & 0xFFFFFFFF for h in (h0, h1) for low in (True, False)]
        if any(s[cell] != side * part for s, part in zip(sums, parts)):
            continue
        found.append((side, h0, h1))
        if len(found) > size:
            break
        for i in range(HASHES):
            other = ((h1 & 0xFFFFFFFFFFFFFFFF) >> 21 * i & (1 << 21) - 1) % cells + cells * i
            n[other] -= side
            x0[other] ^= h0
            x1[other] ^= h1
            for s, part in zip(sums, parts):
                s[other] -= side * part
            open_cells.append(other)
    return not any(map(any, (n, x0, x1, *sums))), found


def solved(source: DataFrame, target: DataFrame, cells: int) -> DataFrame:
    """(bin, solved, side, h0, h1) from both sides' sketches; a bin without differences or unsolved has one row without digest."""
    joined = source.withColumn("sign", F.lit(1)).unionByName(target.withColumn("sign", F.lit(-1)))
    left = (
        joined.groupBy("bin", "cell")
        .agg(
            F.sum(F.col("n") * F.col("sign")).alias("n"),
            F.bit_xor("x0").alias("x0"),
            F.bit_xor("x1").alias("x1"),
            *[F.sum(F.col(s) * F.col("sign")).alias(s) for s in SUMS],
        )
        .where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in ("n", "x0", "x1", *SUMS)]))
    )

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        done, rows = solve_bin(table, cells)
        side, h0, h1 = zip(*rows) if done else ((None,), (None,), (None,))
        columns = [pa.array([key[0].as_py()] * len(side)), pa.array([done] * len(side)), pa.array(side, pa.int32())]
        return pa.table([*columns, pa.array(h0, pa.int64()), pa.array(h1, pa.int64())], names=["bin", "solved", "side", "h0", "h1"])

    return left.groupBy("bin").applyInArrow(run, FOUND)


def _level() -> Column:
    """Half of all rows have level 0, half of the others level 1, and so on."""
    top = F.shiftrightunsigned("h0", 64 - LEVELS)
    return F.lit(LEVELS - 1) - F.floor(F.log2(F.greatest(top, F.lit(1))))


def estimated_differences(source: DataFrame, target: DataFrame) -> int:
    """About how many digests only one side has, from sketches of fixed size.

    The highest levels hold few differences and can be solved.  Those found there
    stand for the ones on the levels below.
    """
    found = solved(sketch(source, _level(), LEVEL_CELLS), sketch(target, _level(), LEVEL_CELLS), LEVEL_CELLS)
    levels = {r.bin: (r.solved, r.n) for r in found.groupBy("bin").agg(F.bool_and("solved").alias("solved"), F.count("side").alias("n")).collect()}
    total = 0
    for level in range(LEVELS - 1, -1, -1):
        done, n = levels.get(level, (True, 0))
        if not done:
            return max(total, 1) << level + 1
        total += n
    return total


def differing_digests(source: DataFrame, target: DataFrame, folder: str, expected: int | None = None) -> DataFrame:
    """(side, h0, h1): every digest that only ``source`` (1) or only ``target`` (-1) has.

    Both hold distinct digests (h0, h1).  ``expected`` replaces the estimate of
    the number of differences; a wrong one costs further passes, not results.
    """
    expected = estimated_differences(source, target) if expected is None else expected
    bins, turn, parts = -(-expected // BIN_DIFFERENCES) or 1, 0, []
    while True:
        bin_of = F.pmod("h0", F.lit(bins))
        found = stage(solved(sketch(source, bin_of, BIN_CELLS), sketch(target, bin_of, BIN_CELLS), BIN_CELLS), f"{folder}/found-{turn}")
        parts.append(found.where("solved").select("side", "h0", "h1"))
        crowded = found.where("NOT solved").select("bin")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, parts)
        source, target = (
            side.withColumn("bin", bin_of).join(crowded, "bin", "left_semi").select("h0", "h1") for side in (source, target)
        )
        bins, turn = bins * 4, turn + 1


def row_changes(source: DataFrame, target: DataFrame, names: tuple[str, str] = ("source", "target")) -> DataFrame:
    """Every distinct whole row that only one of two tables has, after ``side``: one of ``names``.

    Rows are compared typed and null-safe, without a key; repeated rows count
    once.  Between the sides pass the sketches, the digests they lead to, and
    the rows in question.  Two different rows share a digest once in 2^128.
    """
    folder = new_run_dir(source.sparkSession, "sketch")
    a = align(source, target)
    tables = [df.select(*row_digest(a), F.struct(*cols(a.columns)).alias("row")) for df in (a.source, a.target)]
    digests = [stage(df.select("h0", "h1").distinct(), f"{folder}/{name}") for df, name in zip(tables, ("source", "target"))]
    found = differing_digests(*digests, folder)
    sides = [
        df.join(found.where(F.col("side") == sign), ["h0", "h1"], "left_semi").select(F.lit(name).alias("side"), "row.*").distinct()
        for df, sign, name in zip(tables, (1, -1), names)
    ]
    return sides[0].unionByName(sides[1])
