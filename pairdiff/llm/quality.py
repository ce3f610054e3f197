"""Quality rules whose limits follow the data: one set of limits for each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures are
kept for each language and source, and merged into one for each language.  A
limit lies a number of interquartile ranges outside the middle half, so it
adapts to how a source writes and spares documents that are merely at the end
of a narrow range.  The fewer documents a source has, the more its limits lean
on its language's, and those of a small language on all documents'.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairdiff.llm.text_batches import shingle_hashes, slices
from pairdiff.sources.staging import new_run_dir, stage

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")


class Measure(NamedTuple):
    """A measured share: how it is computed, and the narrowest spread that its limits assume.

    Shares of repeats count some more words or lines than there are, so that
    one repeated line doesn't condemn a short text.
    """

    name: str
    value: str
    spread: float
    two_sided: bool = False


MEASURES = (
    Measure("word_length", "word_chars / n_words", 0.5, two_sided=True),
    Measure("symbols", "n_symbols / n_words", 0.05),
    Measure("repeats", "n_repeat_words / (n_words + 50)", 0.05),
    Measure("same_lines", "n_dup_lines / (n_lines + 5)", 0.05),
    Measure("capitals", "n_upper / word_chars", 0.05),
)


def _repeated(words: list[bytes]) -> int:
    """Words that stand in a window of three which occurs twice or more."""
    windows = shingle_hashes(words, 3)
    _, inverse, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[inverse] > 1
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure(data: bytes) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text in UTF-8."""
    words = data.split()
    text = data.decode()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text) - sum(data.count(c) for c in SPACES),
        sum(data.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated(words) if len(words) > 3 else 0,
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(lines),
    )


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the counts of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array([measure(x or b"") for x in batch.column("text").to_pylist()], dtype=np.int64)
            keys = [batch.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.record_batch([*keys, *map(pa.array, counts.T.copy())], names=["doc_id", "lang", "source", *COUNTS])

    return docs.select("doc_id", "lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    )


def adaptive_limits(measures: DataFrame, reach: float, half_trust: int) -> DataFrame:
    """(lang, source, lo_<measure>, hi_<measure>) from merged quantile sketches.

    Quartiles of a group of n documents count with the weight n / (n + ``half_trust``),
    those of the next larger group with the rest.
    """
    names = [m.name for m in MEASURES]
    by_source = measures.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(n).alias(n) for n in names])
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(f"lang_{n}") for n in names])
    overall = by_lang.agg(*[F.kll_merge_agg_double(f"lang_{n}").alias(f"all_{n}") for n in names])
    by_lang = by_lang.withColumnRenamed("lang", "of_lang").join(F.broadcast(overall))
    joined = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def quartile(name: str, q: float) -> Column:
        value = F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(q))
        for sketch in (f"lang_{name}", name):
            n = F.kll_sketch_get_n_double(sketch)
            own = F.kll_sketch_get_quantile_double(sketch, F.lit(q))
            value = (n * own + half_trust * value) / (n + half_trust)
        return value

    limits = []
    for m in MEASURES:
        low, high = quartile(m.name, 0.25), quartile(m.name, 0.75)
        spread = F.greatest(high - low, F.lit(m.spread))
        limits += [(low - reach * spread).alias(f"lo_{m.name}"), (high + reach * spread).alias(f"hi_{m.name}")]
    return joined.select("lang", "source", *limits)


def quality_verdicts(docs: DataFrame, reach: float = 4.0, half_trust: int = 200) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated windows; they have no part in the limits.
    ``kept`` is true for the others whose measures all lie within ``reach``
    spreads of the middle half of their language and source.  A null or empty
    text has no words and fails; null is a language or source of its own.
    """
    spark = docs.sparkSession
    base = new_run_dir(spark, "quality")
    counts = stage(measured(docs), f"{base}/counts").withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    values = counts.withColumns({m.name: F.expr(f"if(n_words > 0, {m.value}, null)") for m in MEASURES})
    limits = adaptive_limits(values.where("NOT base_failed"), reach, half_trust)
    limits = stage(limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"}), f"{base}/limits")
    inside = [F.col(m.name) <= F.col(f"hi_{m.name}") for m in MEASURES]
    inside += [F.col(m.name) >= F.col(f"lo_{m.name}") for m in MEASURES if m.two_sided]
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return values.join(limits, same_group, "left").select(
        "doc_id",
        *COUNTS[:5],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(reduce(lambda a, b: a & b, inside), F.lit(False))).alias("kept"),
        "lang",
        "source",
        *[m.name for m in MEASURES],
    )


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
