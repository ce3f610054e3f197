"""Key hashes, row fingerprints and the building blocks of digests.

A digest of a table is built from one hex hash per row.  The hash is cut
into four 8-digit slices, each read as an unsigned 32-bit integer; the
slices are then summed (``checksum_sum`` family) or XOR-ed (``checksum_xor``
family).  Both folds are commutative and associative, so Spark computes them
as partial aggregates on each executor and only merges a handful of numbers
per task: row order and partitioning never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairdiff.functions.text import exact_encoding, joined_text, null_bitmap


# Hash algorithms accepted by the fingerprint helpers.
ALGORITHMS = ("md5", "sha1", "sha256")

# Separator and null marker of the hyphen-joined row strings that MySQL-side
# row hashes use (CONCAT_WS('-', ...) and COALESCE(c, '#~NULL~#')).
HYPHEN = "-"
ROW_NULL_SENTINEL = "#~NULL~#"


def hex_digest(text: Column, algo: str = "md5") -> Column:
    """Lower-case hex digest of the UTF-8 bytes of ``text``."""
    if algo == "md5":
        return F.md5(text)
    if algo == "sha1":
        return F.sha1(text)
    if algo == "sha256":
        return F.sha2(text, 256)
    raise ValueError(f"unknown hash algorithm {algo!r}; use one of {ALGORITHMS}")


def key_hash(df: DataFrame, keys: Sequence[str], algo: str = "md5", sep: str = HYPHEN) -> Column:
    """Hash of the decimal text of the key parts joined by ``sep``; null parts are skipped."""
    if not keys:
        raise ValueError("key_hash needs at least one key column")
    return hex_digest(joined_text(df, keys, sep), algo)


def row_fingerprint(
    df: DataFrame,
    cols: Sequence[str],
    algo: str = "sha1",
    sep: str = HYPHEN,
    null_text: str | None = None,
    bitmap_cols: Sequence[str] = (),
) -> Column:
    """Hash of a row's values joined by ``sep``.

    ``null_text=None`` skips nulls with their separator, which cannot tell
    ``(NULL, 'x')`` from ``('x', NULL)``; pass a sentinel or ``bitmap_cols``
    (a trailing ``1``/``0`` null flag per column) to see nulls.
    """
    extra = [null_bitmap(bitmap_cols)] if bitmap_cols else []
    return hex_digest(joined_text(df, cols, sep, null_text, extra), algo)


def exact_fingerprint(df: DataFrame, cols: Sequence[str], algo: str = "sha256") -> Column:
    """Hash of the injective row encoding: differs whenever any value differs."""
    return hex_digest(exact_encoding(df, cols), algo)


def hex_slices(hex_col: Column, n: int = 4) -> list[Column]:
    """The first ``n`` 8-digit slices of a hex string as unsigned 32-bit values (bigint)."""
    return [F.conv(F.substring(hex_col, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(n)]


def slice_sums(hex_col: Column, n: int = 4) -> list[Column]:
    """Exact sums of the slices, as decimal(20,0), 0 on empty input.

    The high and low 16 bits are summed as integers, which is much faster than
    adding decimals and exact for up to 10^14 rows, and combined at the end.
    """

    def total(part: Column) -> Column:
        return F.coalesce(F.sum(part), F.lit(0)).cast("decimal(20,0)")

    return [
        (total(F.shiftright(s, 16)) * F.lit(65536) + total(s.bitwiseAND(F.lit(65535)))).cast("decimal(20,0)")
        for s in hex_slices(hex_col, n)
    ]


def slice_xor_hex(hex_col: Column, n: int = 4) -> Column:
    """XOR of the slices over all rows as ``8 * n`` lower-case hex digits; zeros on empty input."""
    parts = [
        F.lpad(F.lower(F.hex(F.coalesce(F.bit_xor(s), F.lit(0).cast("bigint")))), 8, "0")
        for s in hex_slices(hex_col, n)
    ]
    return F.concat(*parts)
