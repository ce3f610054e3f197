"""Row and key hashes as DataFrame operators, and comparisons built on them.

Hashes let two copies be compared while moving only a key and a digest
per row instead of the row itself - the cheap path for wide rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairdiff.functions.hashing import ROW_NULL_SENTINEL, exact_fingerprint, row_fingerprint
from pairdiff.functions.names import col, cols
from pairdiff.functions.text import text_form
from pairdiff.operators import diff as D


def row_inspect(
    df: DataFrame, predicate: Column, plain_cols: Sequence[str], sentinel_cols: Sequence[str], sep: str = "-"
) -> DataFrame:
    """Chosen rows beside the strings their hashes are built from, with and without the null sentinel."""
    types = {f.name: f.dataType for f in df.schema.fields}
    plain = F.concat_ws(sep, *[text_form(col(c), types[c]) for c in plain_cols])
    sentinel = F.concat_ws(
        sep, *[F.coalesce(text_form(col(c), types[c]), F.lit(ROW_NULL_SENTINEL)) for c in sentinel_cols]
    )
    return df.where(predicate).select(*cols(df.columns), plain.alias("plain"), sentinel.alias("sentinel"))


def fingerprint_pairs(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Source and target fingerprints side by side: one row per pair of distinct rows sharing a key.

    An equi join on the key, so rows of unrelated keys are never paired.
    """
    keys = D.check_keys(keys)
    a = D.align(source, target, keys)
    columns = list(columns or a.columns)

    def side(df: DataFrame, name: str) -> DataFrame:
        d = df.distinct()
        return d.select(*cols(keys), row_fingerprint(d, columns, "sha1", "-").alias(name))

    return side(a.source, "src_fingerprint").join(side(a.target, "tgt_fingerprint"), list(keys), "inner")


def changed_keys_by_fingerprint(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on both sides whose rows differ, comparing one exact fingerprint per side.

    Only the key and a 256-bit digest of the injective row encoding are
    shuffled.  Exact repeats count once; keys with two different rows on a
    side are left out, as in :func:`pairdiff.operators.diff.compare`.
    """
    keys = D.check_keys(keys)
    a = D.align(source, target, keys)

    def side(df: DataFrame, tag: str) -> DataFrame:
        fp = exact_fingerprint(df, a.columns)
        return (
            df.where(D.keys_present(keys))
            .select(*cols(keys), fp.alias("_fp"))
            .groupBy(*cols(keys))
            .agg(F.min("_fp").alias(f"{tag}_lo"), F.max("_fp").alias(f"{tag}_hi"))
        )

    j = side(a.source, "s").join(side(a.target, "t"), list(keys), "inner")
    clean = (F.col("s_lo") == F.col("s_hi")) & (F.col("t_lo") == F.col("t_hi"))
    return j.where(clean & (F.col("s_lo") != F.col("t_lo"))).select(*cols(keys))


def fingerprint_blind_updates(source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Updated keys whose two rows get equal null-skipping, hyphen-joined SHA-1 fingerprints.

    These are the changes a comparison by that fingerprint would miss.
    """
    keys = D.check_keys(keys)
    a = D.align(source, target, keys)
    ch = D.compare_aligned(a).where(F.col("op") == D.UPDATE)
    types = a.types

    def fp(side: str) -> Column:
        return F.sha1(F.concat_ws("-", *[text_form(F.col(side)[c], types[c]) for c in columns]))

    return ch.where(fp("src") == fp("tgt")).select(*cols(keys))
