"""Cheap, approximate answers that size or pre-filter a comparison.

* :func:`approx_key_count` - HyperLogLog distinct key count, one pass,
  partial sketches merged per executor.
* :func:`estimate_changes` - diff a deterministic hash sample of the keys
  and scale up.  The sample is chosen by a hash of the key, so both sides
  keep the same keys and the filter runs before any shuffle.
* :func:`absent_keys_bloom` - source keys certainly absent from the target,
  moving only a Bloom filter of the target's keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairdiff.functions.names import col, cols
from pairdiff.operators import diff as D


# Bits per Spark bitmap bucket (bitmap_construct_agg builds 4 KiB bitmaps).
BITMAP_BUCKET_BITS = 32768
SAMPLE_RESOLUTION = 1_000_000


def approx_key_count(df: DataFrame, keys: Sequence[str], lg_k: int = 14) -> Column:
    """Aggregate: approximate number of distinct key values, keys with a null part ignored.

    A HyperLogLog sketch with ``2**lg_k`` registers: relative standard error
    about ``1.04 / sqrt(2**lg_k)``, 0.8% at the default.  A single integer,
    string or binary key is sketched as it is; other keys by the JSON text
    of the key, which is exact per key value.
    """
    keys = D.check_keys(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    direct = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)
    if len(keys) == 1 and isinstance(types.get(keys[0]), direct):
        item = col(keys[0])
    else:
        item = F.when(D.keys_present(keys), F.to_json(F.struct(*cols(keys))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k))


def key_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0) -> DataFrame:
    """Rows whose key falls in a hash sample of about ``fraction`` of all keys, fixed by ``seed``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    cut = int(round(fraction * SAMPLE_RESOLUTION))
    return df.where(F.pmod(F.xxhash64(F.lit(seed), *cols(keys)), F.lit(SAMPLE_RESOLUTION)) < F.lit(cut))


def estimate_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str], fraction: float = 0.7, seed: int = 0
) -> DataFrame:
    """Estimated inserted, deleted and updated key counts from a hash sample of keys.

    One row: ``est_inserted``, ``est_deleted``, ``est_updated`` (sample counts
    divided by the sampled fraction) and ``sample_keys`` (keys examined).
    The default fraction keeps counts of a few hundred changes within 10%.
    """
    keys = D.check_keys(keys)
    cut = int(round(fraction * SAMPLE_RESOLUTION))
    scale = SAMPLE_RESOLUTION / cut
    ch = D.classify(
        key_sample(source, keys, fraction, seed), key_sample(target, keys, fraction, seed), keys, include_conflicts=True
    )
    c = D.diff_counts(ch)
    total = F.col("identical") + F.col("updated") + F.col("inserted") + F.col("deleted") + F.col("conflicted")
    return c.select(
        (F.col("inserted") * F.lit(scale)).cast("double").alias("est_inserted"),
        (F.col("deleted") * F.lit(scale)).cast("double").alias("est_deleted"),
        (F.col("updated") * F.lit(scale)).cast("double").alias("est_updated"),
        total.cast("bigint").alias("sample_keys"),
    )


def _block(keys: Sequence[str], blocks: int) -> Column:
    """The filter block that holds all bits of the key."""
    return F.pmod(F.xxhash64(F.lit(-1), *cols(keys)), F.lit(blocks))


def _bits(keys: Sequence[str], num_hashes: int) -> list[Column]:
    """The key's bit positions inside its block."""
    return [F.pmod(F.xxhash64(F.lit(i), *cols(keys)), F.lit(BITMAP_BUCKET_BITS)) for i in range(num_hashes)]


def bloom_filter(df: DataFrame, keys: Sequence[str], blocks: int, num_hashes: int) -> DataFrame:
    """The Bloom filter of ``df``'s non-null keys as rows ``(block, bitmap)`` of 4 KiB bitmaps.

    Built with partial ``bitmap_construct_agg`` per executor, so only
    bitmaps - never keys - are shuffled.
    """
    clean = df.where(D.keys_present(keys))
    bits = clean.select(_block(keys, blocks).alias("block"), F.explode(F.array(*_bits(keys, num_hashes))).alias("_bit"))
    return bits.groupBy("block").agg(F.bitmap_construct_agg("_bit").alias("bitmap"))


def _bit_is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), 1)), 16, 10).cast("int")
    shifted = F.floor(byte / F.pow(F.lit(2), (bit % 8).cast("int")))
    return F.coalesce((shifted % 2) == 1, F.lit(False))


def absent_keys_bloom(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    expected_keys: int,
    bits_per_key: int = 16,
    num_hashes: int = 8,
) -> DataFrame:
    """Distinct source keys certainly absent from the target.

    A key is reported only when one of its filter bits is unset, so every
    report is correct; a false positive of the filter only hides a key (with
    16 bits per key and 8 hashes, about 0.1% of absent keys).

    ``expected_keys`` (the target's distinct keys, e.g. from
    :func:`approx_key_count`) sets the number of 4 KiB blocks.  All bits of a
    key lie in one block, so one join on the block's number tests it, at any
    size; Spark broadcasts the blocks while they are small.
    """
    keys = D.check_keys(keys)
    blocks = max(1, math.ceil(expected_keys * bits_per_key / BITMAP_BUCKET_BITS))
    probe = source.where(D.keys_present(keys)).select(*cols(keys)).distinct().withColumn("_block", _block(keys, blocks))
    filled = bloom_filter(target, keys, blocks, num_hashes).withColumnRenamed("block", "_block")
    all_set = reduce(lambda a, b: a & b, [_bit_is_set(F.col("bitmap"), bit) for bit in _bits(keys, num_hashes)])
    return probe.join(filled, "_block", "left").where(~all_set).select(*cols(keys))
