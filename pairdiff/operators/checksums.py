"""Order-independent table signatures and their comparison.

A signature is computed without moving rows: each executor hashes its rows
and folds the hash slices into partial sums or XORs; only those partial
aggregates cross the network.  Comparing two copies of a table then costs a
scan of each plus a join of a handful of signature rows, instead of a join
of the tables themselves.

Signatures narrow a difference down to key ranges (``checksum_buckets``) and
then to keys (:func:`drilldown`), so a full row comparison only runs where
something differs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairdiff.functions.hashing import exact_fingerprint, hex_digest, slice_sums, slice_xor_hex
from pairdiff.functions.names import col, cols
from pairdiff.functions.text import joined_text, null_bitmap
from pairdiff.operators import diff as D
from pairdiff.sources.staging import new_run_dir


SUM_NAMES = ("s1", "s2", "s3", "s4")

# Separators and null markers of the hand-run checksum queries.
SUM_SEPARATOR = "/##/"
SUM_NULL_MARKER = "#NULL#"
BUCKET_SEPARATOR = ","
XOR_SEPARATOR = "#"


def slice_sum_columns(hex_col: Column) -> list[Column]:
    sums = slice_sums(hex_col)
    return [F.count(F.lit(1)).alias("cnt")] + [s.alias(n) for s, n in zip(sums, SUM_NAMES)]


def with_signature(df: DataFrame) -> DataFrame:
    return df.withColumn("sig", F.concat(*[F.col(n).cast("string") for n in SUM_NAMES]))


def row_hash(
    df: DataFrame,
    cols: Sequence[str],
    algo: str = "md5",
    sep: str = SUM_SEPARATOR,
    null_text: str | None = None,
    bitmap_cols: Sequence[str] = (),
) -> Column:
    """Hex hash of the row string of ``cols`` (see :func:`joined_text`)."""
    extra = [null_bitmap(bitmap_cols)] if bitmap_cols else []
    return hex_digest(joined_text(df, cols, sep, null_text, extra), algo)


def checksum_sum(
    df: DataFrame,
    cols: Sequence[str],
    algo: str = "sha1",
    sep: str = SUM_SEPARATOR,
    null_text: str | None = None,
) -> DataFrame:
    """One row: ``cnt``, the exact slice sums ``s1``-``s4`` and ``sig`` (the sums concatenated)."""
    h = row_hash(df, cols, algo, sep, null_text)
    return with_signature(df.select(h.alias("_h")).agg(*slice_sum_columns(F.col("_h"))))


def bucket_label(key: Column, pad: int = 12, prefix_len: int = 7) -> Column:
    """Key range of an integer key: sign, then the absolute value zero-padded to ``pad`` digits, cut to ``prefix_len``.

    Keys with more than ``pad`` digits are not cut, so ranges stay distinct.
    Null keys form their own range, labelled ``null``.
    """
    digits = F.regexp_replace(key.cast("string"), "^-", "")
    padded = F.when(F.length(digits) >= pad, digits).otherwise(F.lpad(digits, pad, "0"))
    sign = F.when(key < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.coalesce(F.substring(F.concat(sign, padded), 1, prefix_len), F.lit("null"))


def checksum_buckets(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    algo: str = "md5",
    sep: str = BUCKET_SEPARATOR,
    pad: int = 12,
    prefix_len: int = 7,
    hash_col: Column | None = None,
) -> DataFrame:
    """Per key range: ``bucket``, ``cnt``, ``min_<key>``, ``s1``-``s4`` and ``sig``."""
    h = hash_col if hash_col is not None else row_hash(df, cols, algo, sep)
    g = df.select(bucket_label(col(key), pad, prefix_len).alias("bucket"), col(key), h.alias("_h"))
    out = g.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(col(key)).alias(f"min_{key}"),
        *[s.alias(n) for s, n in zip(slice_sums(F.col("_h")), SUM_NAMES)],
    )
    return with_signature(out)


def checksum_xor(
    df: DataFrame,
    cols: Sequence[str],
    bitmap_cols: Sequence[str] = (),
    sep: str = XOR_SEPARATOR,
    where: Column | None = None,
    chunk: Column | None = None,
    chunk_num: int = 0,
) -> DataFrame:
    """``chunk_num``, ``cnt`` and ``crc``: the XOR of the rows' 128-bit MD5s as 32 hex digits.

    With ``chunk`` the digest is computed per chunk value; otherwise one row
    for the (optionally filtered) table, numbered ``chunk_num``.  XOR
    cancels equal rows in pairs, so compare ``cnt`` as well.
    """
    if where is not None:
        df = df.where(where)
    h = row_hash(df, cols, "md5", sep, None, bitmap_cols)
    if chunk is None:
        g = df.select(h.alias("_h")).agg(F.count(F.lit(1)).alias("cnt"), slice_xor_hex(F.col("_h")).alias("crc"))
        return g.select(F.lit(chunk_num).cast("int").alias("chunk_num"), "cnt", "crc")
    g = df.select(chunk.alias("chunk_num"), h.alias("_h"))
    return g.groupBy("chunk_num").agg(F.count(F.lit(1)).alias("cnt"), slice_xor_hex(F.col("_h")).alias("crc"))


def compare_signatures(
    src: DataFrame, tgt: DataFrame, on: Sequence[str], fields: Sequence[str], keep_all: bool = False
) -> DataFrame:
    """Full outer join of two signature tables; rows where any field differs (or all with ``keep_all``).

    Columns: ``on``, then ``src_<f>`` and ``tgt_<f>`` for every field, and ``same``.
    """
    s = src.select(*on, *[F.col(f).alias(f"src_{f}") for f in fields])
    t = tgt.select(*on, *[F.col(f).alias(f"tgt_{f}") for f in fields])
    j = s.join(t, list(on), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"src_{f}").eqNullSafe(F.col(f"tgt_{f}")) for f in fields])
    j = j.withColumn("same", same)
    return j if keep_all else j.where(~F.col("same"))


def multiset_bucket_signatures(df: DataFrame, key: str, cols: Sequence[str], prefix_len: int, pad: int = 12) -> DataFrame:
    """Per key range, a signature of the multiset of whole rows that sees every value and null."""
    h = exact_fingerprint(df, cols, "md5")
    return checksum_buckets(df, key, cols, pad=pad, prefix_len=prefix_len, hash_col=h)


def mismatching_ranges(
    source: DataFrame, target: DataFrame, key: str, cols: Sequence[str], prefix_len: int, pad: int = 12,
    within: DataFrame | None = None, parent_len: int | None = None,
) -> DataFrame:
    """Range labels whose row multisets differ between the sides (one column ``bucket``)."""
    if within is not None:
        source = restrict_to_ranges(source, key, within, parent_len, pad)
        target = restrict_to_ranges(target, key, within, parent_len, pad)
    s = multiset_bucket_signatures(source, key, cols, prefix_len, pad)
    t = multiset_bucket_signatures(target, key, cols, prefix_len, pad)
    return compare_signatures(s, t, ["bucket"], ["cnt", *SUM_NAMES]).select("bucket")


def restrict_to_ranges(df: DataFrame, key: str, ranges: DataFrame, prefix_len: int, pad: int = 12) -> DataFrame:
    """Rows whose key range (at ``prefix_len``) is listed in ``ranges``.

    The range list is tiny next to the table; adaptive execution turns the
    semi join into a broadcast once its real size is known.
    """
    tagged = df.withColumn("_bucket", bucket_label(col(key), pad, prefix_len))
    return tagged.join(ranges.withColumnRenamed("bucket", "_bucket"), "_bucket", "left_semi").drop("_bucket")


def row_digests(sides: dict[str, DataFrame], key: str, cols: Sequence[str], path: str) -> dict[str, DataFrame]:
    """Write ``(key, _h)`` per side - the key and the SHA-256 (32 bytes) of each row's injective encoding.

    All sides are written by one job into one table partitioned by side;
    the returned frames read back one partition each.  One scan of the wide
    tables produces these narrow digests; everything after reads them.
    """
    frames = [
        df.select(
            F.lit(side).alias("_side"),
            col(key).alias(key),
            F.unhex(exact_fingerprint(df, cols, "sha256")).alias("_h"),
        )
        for side, df in sides.items()
    ]
    narrow = reduce(lambda a, b: a.unionByName(b), frames)
    narrow.write.partitionBy("_side").parquet(path)
    staged = narrow.sparkSession.read.schema(narrow.schema).parquet(path)
    return {side: staged.where(F.col("_side") == side).drop("_side") for side in sides}


def _digest_ranges(
    s: DataFrame, t: DataFrame, key: str, prefix_len: int, pad: int, within: DataFrame | None, parent_len: int | None
) -> DataFrame:
    if within is not None:
        s = restrict_to_ranges(s, key, within, parent_len, pad)
        t = restrict_to_ranges(t, key, within, parent_len, pad)
    h = F.hex(F.col("_h"))
    sig_s = checksum_buckets(s, key, (), pad=pad, prefix_len=prefix_len, hash_col=h)
    sig_t = checksum_buckets(t, key, (), pad=pad, prefix_len=prefix_len, hash_col=h)
    return compare_signatures(sig_s, sig_t, ["bucket"], ["cnt", *SUM_NAMES]).select("bucket")


def drilldown(
    source: DataFrame,
    target: DataFrame,
    key: str,
    levels: Sequence[int] = (7, 10),
    pad: int = 12,
    work: str | None = None,
) -> DataFrame:
    """Keys whose multiset of whole rows (repeats counted) differs between the sides.

    Each side is scanned once into a narrow table of key and row digest
    (SHA-256 of the injective row encoding), written under ``work``
    (default: a fresh folder in the session's work folder).  Mismatching
    key ranges are refined level by level on those digests, each level's
    prefix length narrowing the ranges; in the ranges that still differ,
    the copies of each distinct digest are counted per key and side.  A key
    is listed when any of its distinct rows has different copy counts on the
    two sides - a change goes unseen only if two different rows share a
    SHA-256.  Only narrow rows of mismatching ranges are shuffled, and
    repeated rows of a hot key fold into one count before the shuffle.

    Result: ``key``, ``src_rows``, ``tgt_rows`` (rows carrying the key on
    each side, 0 when absent or when the key is null).
    """
    a = D.align(source, target, [key])
    s, t, cols = a.source, a.target, list(a.columns)
    work = work or new_run_dir(s.sparkSession, "drilldown")
    digests = row_digests({"source": s, "target": t}, key, cols, f"{work}/digests")
    sd, td = digests["source"], digests["target"]
    ranges, parent = None, None
    for level in levels:
        ranges = _digest_ranges(sd, td, key, level, pad, ranges, parent)
        parent = level
    if ranges is not None:
        sd, td = (restrict_to_ranges(x, key, ranges, parent, pad) for x in (sd, td))
    both = sd.select(key, "_h", F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        td.select(key, "_h", F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    per_row = both.groupBy(key, "_h").agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_s").alias("src_rows"),
        F.sum("_t").alias("tgt_rows"),
        F.bool_or(F.col("_s") != F.col("_t")).alias("_differs"),
    )
    counted = col(key).isNotNull()
    return per_key.where(F.col("_differs")).select(
        key,
        F.when(counted, F.col("src_rows")).otherwise(F.lit(0)).cast("bigint").alias("src_rows"),
        F.when(counted, F.col("tgt_rows")).otherwise(F.lit(0)).cast("bigint").alias("tgt_rows"),
    )


def bucket_scoped_changes(
    source: DataFrame, target: DataFrame, key: str, prefix_len: int = 7, pad: int = 12
) -> DataFrame:
    """The insert, delete and update rows of the keyed diff, comparing only key ranges whose signatures differ."""
    a = D.align(source, target, [key])
    ranges = mismatching_ranges(a.source, a.target, key, list(a.columns), prefix_len, pad)
    s = restrict_to_ranges(a.source, key, ranges, prefix_len, pad)
    t = restrict_to_ranges(a.target, key, ranges, prefix_len, pad)
    return D.table_diff(s, t, [key], include_identical=False)


def table_signature(df: DataFrame, algo: str = "md5") -> DataFrame:
    """``cnt`` and ``s1``-``s4`` over all columns, nulls written ``#NULL#``, joined by ``/##/``."""
    h = row_hash(df, df.columns, algo, SUM_SEPARATOR, SUM_NULL_MARKER)
    return df.select(h.alias("_h")).agg(*slice_sum_columns(F.col("_h")))
