"""The main text of web pages, found by a conditional random field over their leaf blocks.

Each block is described by the tags around it, the names in their class and
id, and its own text.  The field is trained on pages whose blocks are labelled,
and the most likely labels of a page as a whole are found by Viterbi decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairdiff.llm.chain_field import first_of_each, fit, viterbi
from pairdiff.llm.page_blocks import Block, page_blocks
from pairdiff.llm.sample_pages import sample_page
from pairdiff.llm.text_batches import slices

NAME = re.compile(r"[a-z]+")
TEXT_PAGES = 200
TRAINING_PAGES = 700


class Model(NamedTuple):
    """Weights of block features, bias and label changes."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray


@lru_cache(maxsize=20_000)
def _around(ancestors: tuple[tuple[str, str], ...]) -> frozenset[str]:
    """Features from the tags around a block; names also count by their first letters."""
    found = {f"in {tag}" for tag, _ in ancestors if tag not in ("html", "body", "div")}
    for _, names in ancestors:
        for name in NAME.findall(names):
            found |= {f"name {name}", f"name {name[:5]}*"}
    return frozenset(found)


def _own(block: Block) -> list[str]:
    """Features of a block's text."""
    size = len(block.text)
    return [
        f"size {min(size, 400).bit_length()}",
        f"linked {min(2 * block.linked // size, 2)}",
        f"ends {block.text[-1] in '.!?:;\"'}",
        f"mark {block.text[0] in '©®|»›'}",
    ]


def train(texts: list[str], pages: int = TRAINING_PAGES, seed: int = 5) -> Model:
    """Fit the field on labelled pages in varied layouts, filled with ``texts``."""
    pick = Random(seed)
    rows: list[list[str]] = []
    labels: list[bool] = []
    sizes = []
    for _ in range(pages):
        parts = sample_page(texts, pick)
        html = "<html><body>"
        before = 0
        for part, label in parts:
            html += part
            found = len(page_blocks(html))
            labels += [label] * (found - before)
            before = found
        blocks = page_blocks(html)
        rows += [[*_around(b.ancestors), *_own(b)] for b in blocks]
        sizes.append(len(blocks))
    names = sorted({f for x in rows for f in x})
    place = {f: k for k, f in enumerate(names)}
    at = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    what = np.array([place[f] for x in rows for f in x], dtype=np.int64)
    weights, bias, moves = fit(at, what, np.array(labels, dtype=bool), first_of_each(sizes), len(names), rounds=150)
    return Model(dict(zip(names, weights.tolist())), bias, moves)


def main_text(html: str, model: Model, known: dict) -> str:
    """The blocks of a page that belong to its article, joined by one space."""
    blocks = page_blocks(html)
    scores = []
    for b in blocks:
        if (s := known.get(b.ancestors)) is None:
            known[b.ancestors] = s = model.bias + sum(model.weights.get(f, 0.0) for f in _around(b.ancestors))
        scores.append(s + sum([model.weights.get(f, 0.0) for f in _own(b)]))
    return " ".join([b.text for b, own in zip(blocks, viterbi(scores, model.moves)) if own])


def extract_text(pages: DataFrame, model: Model) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without an article, has an empty text.
    Repeated rows each get their own.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in slices(batches, "html"):
            texts = [main_text(x or "", model, known) for x in batch.column("html").to_pylist()]
            if len(known) > 100_000:
                known.clear()
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def training_texts(pages: DataFrame, count: int = TEXT_PAGES) -> list[str]:
    """Paragraphs of at most ``count`` pages, the first by a hash of page_id, to fill training pages with."""
    usable = pages.where("page_id IS NOT NULL AND length(html) BETWEEN 1 AND 100000")
    # Only ids are sorted, so a task sends numbers, not pages.
    ids = [r.page_id for r in usable.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(count).collect()]
    one_each = usable.where(F.col("page_id").isin(ids)).groupBy("page_id").agg(F.min("html").alias("html"))
    html = {r.page_id: r.html for r in one_each.collect()}
    found = [b.text for i in ids for b in page_blocks(html[i]) if not b.linked]
    return found or ["A short text stands in where no page has one."]


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages, train(training_texts(pages)))
