"""Draw the documents of a corpus that look most like a target text collection.

Features of a text are all runs of one to three words, hashed into buckets.  How
much more common a bucket is in the target than in the corpus is its gain; a
document's weight sums the gains of its features; texts are hashed once, and
their buckets written for the second look.  Noise of a Gumbel
distribution added to the weights makes the highest scores a random draw
without replacement in which likelier documents come up more often.

Hashing works on whole slices of a batch.  Distinct features are grouped by
their length in bytes into two-dimensional byte arrays, and the CRC of all rows
of an array advances column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairdiff.llm.text_batches import slices
from pairdiff.sources.staging import new_run_dir, stage

BUCKETS = 10_000
LONGEST_RUN = 3
SLICE_BYTES = 1 << 22
#: Longer features are so few that a matrix of their bytes gains nothing.
LONG_FEATURE = 1 << 10


def _lower_words() -> np.ndarray:
    """For each byte the byte that a word has for it, 0 for all others: digits, letters, all beyond ASCII."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    ascii_word = np.zeros(256, dtype=bool)
    ascii_word[ord("0") : ord("9") + 1] = ascii_word[ord("a") : ord("z") + 1] = ascii_word[128:] = True
    return np.where(ascii_word[table], table, 0).astype(np.uint8)


def _crc_steps() -> np.ndarray:
    """The CRC-32 register after one more byte, for each value of its lowest byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    return step


WORD_BYTE, CRC_STEP = _lower_words(), _crc_steps()


def crc_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``; spans of equal length are worked on together."""
    out = np.empty(len(starts), dtype=np.uint32)
    sizes = np.minimum(lengths, LONG_FEATURE + 1).astype(np.uint16)
    for size, group in enumerate(np.split(np.argsort(sizes, kind="stable"), np.cumsum(np.bincount(sizes)))):
        if not len(group):
            continue
        if size > LONG_FEATURE:
            out[group] = [zlib.crc32(data[s : s + n]) for s, n in zip(starts[group].tolist(), lengths[group].tolist())]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, size)[starts[group]]
        register = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            register = CRC_STEP[(register & 0xFF) ^ column] ^ (register >> 8)
        out[group] = ~register
    return out


def _codes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each value, equal for equal values, and the place of one value of each number."""
    codes = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    place = np.empty(codes.max() + 1, dtype=np.int64)
    place[codes] = np.arange(len(codes))
    return codes, place


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For an array of texts: their numbers of words and of features, and the buckets of all features, text by text.

    A null text has no words.
    """
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1)
    raw = np.frombuffer(b"\n".join([text or b"" for text in texts.to_pylist()]), dtype=np.uint8)
    data = np.append(WORD_BYTE[raw], np.uint8(0))
    inside = np.concatenate([[False], data != 0])
    starts, stops = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    owner = np.searchsorted(ends, starts, side="right")
    n_words = np.bincount(owner, minlength=len(texts))
    if not len(starts):
        return n_words, n_words, owner
    # The words again, one space after each, so that every feature is one span.
    lengths = stops - starts
    keep = data != 0
    keep[stops] = True
    line = np.where(data == 0, np.uint8(32), data)[keep]
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(line))), pa.py_buffer(line)]
    )
    word_codes, _ = _codes(words)
    owners, found = [], []
    begun = np.zeros(len(starts), dtype=np.int64)  # the number of the run, one word shorter, that begins at each word
    for run in range(1, LONGEST_RUN + 1):
        at = np.flatnonzero(owner[run - 1 :] == owner[: max(len(owner) - run + 1, 0)])
        if not len(at):
            break
        last = at + run - 1
        codes, place = _codes(pa.array(begun[at] * len(starts) + word_codes[last]))
        first, end = starts[at[place]], starts[last[place]] + lengths[last[place]]
        found.append((crc_of_spans(line, first, end - first) % buckets).astype(np.int64)[codes])
        owners.append(owner[at])
        begun[at] = codes
    by_text = np.argsort(np.concatenate(owners).astype(np.min_scalar_type(len(texts))), kind="stable")
    n_features = np.maximum(n_words[:, None] - np.arange(LONGEST_RUN), 0).sum(axis=1)
    return n_words, n_features, np.concatenate(found)[by_text]


def hashed(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, buckets) of each row; ``buckets`` holds 16 bits a feature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            n_words, n_features, found = feature_buckets(batch.column("text"), buckets)
            ends = np.concatenate([[0], np.cumsum(n_features) * 2]).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(found.astype("<u2"))]
            )
            columns = [batch.column("doc_id"), pa.array(n_words), pa.array(n_features), packed]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_features", "buckets"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, buckets binary"
    )


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("buckets").to_pylist()), dtype="<u2")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``hashed`` fall into each bucket; a task sends one number a bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches, "buckets"):
            total += np.bincount(_unpacked(batch), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = features.select("buckets").mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down.

    Every bucket counts once more than it was seen.
    """
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def weighted(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row of ``hashed``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "buckets"):
            sums = np.concatenate([[0], np.cumsum(gain[_unpacked(batch)])])
            stop = np.cumsum(batch.column("n_features").to_numpy())
            weight = sums[stop] - sums[np.concatenate([[0], stop[:-1]])]
            yield batch.drop_columns(["buckets"]).append_column("weight", pa.array(weight))

    return features.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) and the ranks of those drawn to resemble ``target`` (text).

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, rounded down: the highest scores, ties to the smaller doc_id.  The
    others have a null ``rank``.  Every row counts, repeated ones too.  Null and
    empty texts have no features and weight 0; a null doc_id draws its noise as
    an empty one does.  Other columns are left out.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "resample")
    features = stage(hashed(docs), f"{folder}/features")
    gain = gains(bucket_counts(features), bucket_counts(hashed(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"))))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    eligible = F.col("n_words") >= least_words
    scored = weighted(features, gain).withColumn("score", F.col("weight") + noise)
    # Sorted by score into ranges: a rank is a place in a range after all rows of the ranges before it.
    order = [F.when(eligible, F.col("score")).desc_nulls_last(), F.col("doc_id"), F.col("n_features")]
    scored = stage(scored, f"{folder}/scored").repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    scored = stage(scored, f"{folder}/ranges")
    parts = scored.groupBy("part").agg(F.count_if(eligible).alias("n"))
    n_drawn = percent * (parts.agg(F.sum("n")).first()[0] or 0) // 100
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (
        scored.join(F.broadcast(before), "part")
        .withColumn("place", place)
        .select("doc_id", "n_features", "weight", "score", F.when(eligible & (F.col("place") <= n_drawn), F.col("place")).alias("rank"))
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, a twentieth of them drawn to resemble the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
