"""Rows that only moved to another key: a delete and an insert with the same content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairdiff.functions.names import cols
from pairdiff.operators.diff import DELETE, INSERT, check_keys, content_digests
from pairdiff.operators.numbering import numbered
from pairdiff.sources.staging import new_run_dir, stage


def moved_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """(old_<key>, new_<key>, carried columns) of rows whose key changed and nothing else.

    Candidates are the keys that only the target has (old) and those that only
    the source has (new); they fit if all other columns are equal, typed and
    null-safe.  Every key is used once: of rows with equal content the lowest
    old key goes with the lowest new one, the second with the second, until a
    side runs out.  Exact repeats count once, and keys that are null or hold
    different rows take no part.

    A content that many rows share is numbered across tasks, and its pairs
    meet by content and number, so it never gathers in one place.
    """
    keys = check_keys(keys)
    found = content_digests(source, target, keys, carry)
    found = stage(found.where(F.col("op").isin(INSERT, DELETE)), new_run_dir(source.sparkSession, "moved"))

    def side(op: str, prefix: str, carried: Sequence[str]) -> DataFrame:
        named = [F.col("key")[k].alias(f"{prefix}_{k}") for k in keys]
        rows = found.where(F.col("op") == op).select("h0", "h1", *named, *[F.col("carried")[c].alias(c) for c in carried])
        return numbered(rows, [f"{prefix}_{k}" for k in keys], within=["h0", "h1"], name="_nth")

    pairs = side(DELETE, "old", ()).join(side(INSERT, "new", carry), ["h0", "h1", "_nth"])
    return pairs.select(*cols([f"old_{k}" for k in keys]), *cols([f"new_{k}" for k in keys]), *cols(carry))
