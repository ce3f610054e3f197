"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  A word of a toxic
training document is labelled toxic when it, or a prefix of it, occurs in toxic
documents far more often than chance allows.  The field learns these labels
from each word's form and from the label before it, so it also tags forms that
it hasn't seen.  Forward-backward marginals give every word's probability; a
document's score is a logistic function of their sum and their maximum.
"""

from __future__ import annotations

import math
import re
import sys
import warnings
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pairdiff.llm.chain_field import first_of_each, fit, marginals
from pairdiff.llm.text_batches import WORD_SLICE_BYTES, slices

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
#: Log-likelihood ratio above which a form counts as toxic: about one in 10 million by chance.
SIGNIFICANT = 28.0
#: At most so many documents of at most so many characters are learned from.
SAMPLE_DOCS, SAMPLE_CHARS = 4000, 8000
MOST_WORDS = 200_000


class Model(NamedTuple):
    """Weights: of word forms for the label toxic, of label changes, and of the document score."""

    forms: dict[str, float]
    bias: float
    moves: np.ndarray
    document: np.ndarray


def _forms(word: str) -> list[str]:
    """The word itself and its prefixes, which tell inflected forms of one stem."""
    return [f"={word}", *(word[:k] for k in PREFIXES if len(word) >= k)]


def _ratio(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a form that prefers toxic documents; 0 for one that doesn't."""
    share, rate = toxic / all_toxic, (toxic + clean) / (all_toxic + all_clean)
    if share <= rate or toxic < 0.8 * (toxic + clean):
        return 0.0
    part = lambda k, n, p: k * math.log(max(p, 1e-12)) + (n - k) * math.log(max(1 - p, 1e-12))
    return 2 * (
        part(toxic, all_toxic, share)
        + part(clean, all_clean, clean / all_clean)
        - part(toxic, all_toxic, rate)
        - part(clean, all_clean, rate)
    )


def _different(texts: list[list[str]]) -> np.ndarray:
    """Which documents are mostly new: copies of one text must not count as evidence many times."""
    seen: set[int] = set()
    new = np.ones(len(texts), dtype=bool)
    for k, words in enumerate(texts):
        marks = {h for i in range(len(words) - 3) if (h := xxh3_64_intdigest(" ".join(words[i : i + 4]))) % 16 == 0}
        new[k] = len(marks & seen) <= 0.3 * len(marks)
        seen |= marks
    return new


def _train_field(texts: list[list[str]], toxic: np.ndarray) -> tuple[dict[str, float], float, np.ndarray]:
    """Weights of forms, bias and label changes from labelled documents."""
    counts = [Counter(), Counter()]
    for words, y in zip(texts, toxic):
        counts[int(y)].update({f for w in set(words) for f in _forms(w)})
    n_toxic, n_clean = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    strong = {f for f, c in counts[1].items() if c >= 5 and _ratio(c, counts[0][f], n_toxic, n_clean) >= SIGNIFICANT}
    del counts
    target = np.array([bool(y) and not strong.isdisjoint(_forms(w)) for x, y in zip(texts, toxic) for w in x], dtype=bool)
    words = [w for x in texts for w in x]
    # Forms of toxic words have weights of their own; all others share the bias.
    names = sorted({f for w, y in zip(words, target) if y for f in _forms(w)})
    place = {f: k for k, f in enumerate(names)}
    by_word = {w: [place[f] for f in _forms(w) if f in place] for w in set(words)}
    at = np.array([i for i, w in enumerate(words) for _ in by_word[w]], dtype=np.int64)
    what = np.array([k for w in words for k in by_word[w]], dtype=np.int64)
    weights, bias, moves = fit(at, what, target, first_of_each([len(x) for x in texts]), len(names))
    return dict(zip(names, weights.tolist())), bias, moves


def _document_features(p: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per document: 1, the highest marginal, and the logarithm of one plus their sum."""
    out = np.zeros((len(sizes), 3))
    out[:, 0] = 1
    filled = np.flatnonzero(sizes)
    if len(filled):
        first = (np.cumsum(sizes) - sizes)[filled]
        out[filled, 1] = np.maximum.reduceat(p, first)
        out[filled, 2] = np.log1p(np.add.reduceat(p, first))
    return out


def train(rows: Iterable[tuple[str | None, int]]) -> Model:
    """Fit the field and the document score on (text, toxic) rows.

    Without texts of both kinds there is nothing to tell them apart by: a
    warning says so, and the model gives no text a score or a span.
    """
    rows = list(rows)
    texts = [[sys.intern(w.lower()) for w in WORD.findall(t or "")] for t, _ in rows]
    toxic = np.array([bool(y) for _, y in rows], dtype=bool)
    if toxic.all() or not toxic.any():
        warnings.warn("no toxic or no clean texts to learn from: nothing will count as toxic", stacklevel=2)
        return Model({}, -30.0, np.full((2, 2), 0.5), np.array([-30.0, 0.0, 0.0]))
    new = _different(texts)
    texts, toxic = [x for x, k in zip(texts, new) if k], toxic[new]
    forms, bias, moves = _train_field(texts, toxic)
    model = Model(forms, bias, moves, np.zeros(3))
    features = _document_features(*_word_marginals(model, texts, {})[:2])
    weights = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(3)
        weights += np.linalg.solve(curve, features.T @ (toxic - p) - 0.1 * weights)
    return model._replace(document=weights)


def _word_marginals(model: Model, texts: list[list[str]], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all words in a row, and each document's number of words."""
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    scores = np.empty(sizes.sum())
    get, at = model.forms.get, 0
    for words in texts:
        for w in words:
            if (s := known.get(w)) is None:
                known[w] = s = model.bias + sum([get(f, 0.0) for f in _forms(w.lower())])
            scores[at] = s
            at += 1
    return marginals(scores, first_of_each(sizes), model.moves), sizes


def training_rows(docs: DataFrame, labels: DataFrame, keep: Column, sample_docs: int = SAMPLE_DOCS) -> list[tuple[str, int]]:
    """A bounded sample of labelled documents, half of them toxic where there are enough.

    ``keep`` says which labelled rows may be learned from.  At most
    ``sample_docs`` documents are taken, in the order of a hash of doc_id, from
    those of at most ``SAMPLE_CHARS`` characters.
    """
    short = F.length("text") <= SAMPLE_CHARS
    known = labels.where(keep & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.where(short).select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    ids = [known.where(f"toxic = {y}").orderBy(order).limit(sample_docs // 2) for y in (1, 0)]
    rows = docs.where(short).select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id").select("text", "toxic")
    return [(r.text, r.toxic) for r in rows.toLocalIterator()]


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half, with all their columns.

    A row is judged where it is read, so no text is joined to its score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches, most=WORD_SLICE_BYTES):
            score = _scores(shared.value, batch.column("text").to_pylist(), known)[0]
            yield batch.filter(pa.array(score < 0.5))

    return docs.mapInArrow(run, docs.schema)


def _scores(model: Model, texts: list[str | None], known: dict[str, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document scores, all words' marginals in a row, and the documents' numbers of words."""
    p, sizes = _word_marginals(model, [WORD.findall(x or "") for x in texts], known)
    if len(known) > MOST_WORDS:
        known.clear()
    odds = _document_features(p, sizes) @ model.document
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), p, sizes


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, predicted, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` holds start and end, in code points, of words that are toxic
    with a probability of one half or more; neighbours form one span.  A null
    or empty text has no spans and the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in slices(batches, most=WORD_SLICE_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            score, p, sizes = _scores(model, texts, known)
            ends = np.cumsum(sizes)
            marked = np.searchsorted(ends, np.flatnonzero(p >= 0.5), side="right")
            spans: list[list[dict[str, int]]] = [[] for _ in texts]
            for k in np.unique(marked):
                spans[k] = _spans(texts[k], p[ends[k] - sizes[k] : ends[k]] >= 0.5)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(score),
                    pa.array((score >= 0.5).astype(np.int32)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["doc_id", "score", "predicted", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, predicted int, spans array<struct<start:int,end:int>>"
    )


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Places of the marked words; words next to each other are joined."""
    out: list[dict[str, int]] = []
    last = -2
    for k, m in enumerate(WORD.finditer(text)):
        if k < len(toxic) and toxic[k]:
            if last == k - 1:
                out[-1]["end"] = m.end()
            else:
                out.append({"start": m.start(), "end": m.end()})
            last = k
    return out


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trained_model(spark, data_dir: str) -> Model:
    """A model from the labelled documents of a data folder, without the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return train(training_rows(docs, labels, ~held_out(F.col("doc_id"))))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = toxicity_scores(docs, trained_model(spark, data_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted", "spans"
    )
