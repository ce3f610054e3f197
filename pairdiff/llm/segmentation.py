"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

A text's lattice has a node between any two characters and an edge for every
piece that fits.  Pieces hold spaces only in front and no line breaks, so the
lattice falls apart into chunks: a run of spaces with the word after it, or a
line break.  Forward Viterbi scores over all different chunks of a batch give
each one's best segmentation and how far behind the runner-up is.  A text's
other segmentations change only the chunks with the closest runners-up; for
these a backward A* search, with the forward scores as its exact heuristic,
yields complete segmentations in order of score.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pairdiff.llm.text_batches import WORD_SLICE_BYTES, slices

CHUNK = re.compile(r" *[^ \n]+| +|\n")
SPACE = "▁"
BLOCK = 400_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Hashes start here; from 0, a leading NUL would leave them unchanged.
START = np.uint64(0x243F6A8885A308D3)
NONE = -1e30


class Vocabulary:
    """The pieces of a serialised SentencePiece model, with the score of each.

    Unigram models carry log-probabilities.  In a merge model the scores are
    ranks; a piece of rank r then counts as -log(r + 1), as Zipf's law has it.
    Characters without a piece are spelt in byte pieces.
    """

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        used = [i for i in range(len(source)) if not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in used if source.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary lacks byte pieces")
        ids = sorted((i for i in used if not source.is_byte(i)), key=lambda i: -source.get_score(i))
        scores = [source.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            scores = [-math.log(r + 1) for r in range(len(ids))]
        self.byte_score = min(scores) - 10
        self.texts = [b""] * len(source)
        self.pieces: dict[str, tuple[float, int]] = {}
        for i, s in zip(ids, scores):
            text = source.id_to_piece(i).replace(SPACE, " ")
            if "\n" in text or " " in text.lstrip(" "):
                raise ValueError(f"piece {i} holds a space or line break inside")
            self.texts[i] = text.encode()
            self.pieces[text] = (s, i)
        for b, i in self.bytes.items():
            self.texts[i] = bytes([b])
            if b < 128:
                self.pieces.setdefault(chr(b), (self.byte_score, i))
        self.longest = max(map(len, self.pieces))
        keys = np.array([_hash(x) for x in self.pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([i for _, i in self.pieces.values()], dtype=np.int32)[order]
        self.scores = np.array([s for s, _ in self.pieces.values()])[order]
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the substring hashes are pieces, and the pieces' rows."""
        at = np.flatnonzero(self.hint[keys >> np.uint64(44)])
        row = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        hit = self.keys[row] == keys[at]
        return at[hit], row[hit]

    def _edges(self, chunk: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """(start, score, ids) of every piece that ends there, the longest first."""
        for start in range(max(0, end - self.longest), end):
            if (piece := self.pieces.get(chunk[start:end])) is not None:
                yield start, piece[0], (piece[1],)
        if chunk[end - 1] not in self.pieces:
            spelt = tuple(self.bytes[b] for b in chunk[end - 1].encode())
            yield end - 1, self.byte_score * len(spelt), spelt

    def nbest(self, chunk: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a chunk as (score, ids): forward Viterbi, then backward A*.

        Paths are ordered by what they lose against the best one, which is
        exactly 0 along it.  Of equal paths the newest goes on, so each is
        followed to its end at once, the first one as in ``viterbi``.  No
        segmentation needs more than the ``n`` best ways from a place to the
        end, so each place is left at most ``n`` times.
        """
        size = len(chunk)
        best = [0.0]
        for end in range(1, size + 1):
            best.append(max([best[start] + score for start, score, _ in self._edges(chunk, end)]))
        found, made = [], 0
        left = [0] * (size + 1)
        agenda: list = [(0.0, made, size, None)]
        while agenda and len(found) < n:
            loss, _, end, path = heapq.heappop(agenda)
            if not end:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((best[size] - loss, tuple(ids)))
                continue
            if left[end] == n:
                continue
            left[end] += 1
            for start, score, piece in self._edges(chunk, end):
                if left[start] < n:
                    made -= 1
                    heapq.heappush(agenda, (loss + (best[end] - (best[start] + score)), made, start, (piece, path)))
        return found

    def viterbi(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best score, lead over the runner-up, number of pieces and all pieces in a row, for many chunks."""
        sizes = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        width = 1 << np.ceil(np.log2(np.maximum(sizes, 4))).astype(int)
        width = np.where((width > 4) & (sizes <= width * 3 // 4), width * 3 // 4, width)
        order = np.argsort(width, kind="stable")
        score, lead = np.zeros(len(chunks)), np.zeros(len(chunks))
        pieces: list = [None] * len(chunks)
        start = 0
        while start < len(order):
            w = int(width[order[start]])
            stop = min(int(np.searchsorted(width[order], w, side="right")), start + max(1, BLOCK // w))
            own = order[start:stop]
            self._block([chunks[i] for i in own], sizes[own], w, own, score, lead, pieces)
            start = stop
        counts = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        return score, lead, counts, np.concatenate(pieces) if pieces else np.zeros(0, np.int32)

    def _block(self, chunks, sizes, width, own, score, lead, pieces) -> None:
        """Chunks of about one length side by side: one step of the forward search serves them all."""
        n = len(chunks)
        text = "".join([c.ljust(width, "\0") for c in chunks]).encode("utf-32-le")
        letters = np.frombuffer(text, dtype=np.uint32).reshape(n, width).T.astype(np.uint64)
        best = np.full((width + 1, n), NONE)
        next_best = np.full((width + 1, n), NONE)
        best[0] = 0
        came = np.zeros((width + 1, n), dtype=np.int16)
        piece = np.zeros((width + 1, n), dtype=np.int32)
        edges = []
        key = np.full_like(letters, START)
        for length in range(1, min(width, self.longest) + 1):
            key = _mix(key[: width - length + 1], letters[length - 1 :])
            at, row = self.find(key.ravel())
            edges.append((at, row, np.searchsorted(at, np.arange(width - length + 2) * n)))
        for end in range(1, width + 1):
            for length, (at, row, cut) in enumerate(edges[:end], 1):
                a, b = cut[end - length], cut[end - length + 1]
                if a == b:
                    continue
                who, what = at[a:b] - (end - length) * n, row[a:b]
                step = self.scores[what]
                first, second = best[end - length, who] + step, next_best[end - length, who] + step
                old = best[end, who]
                better = first > old
                next_best[end, who] = np.maximum(np.maximum(np.minimum(first, old), second), next_best[end, who])
                best[end, who[better]] = first[better]
                came[end, who[better]] = length
                piece[end, who[better]] = self.ids[what[better]]
        each = np.arange(n)
        score[own] = best[sizes, each]
        lead[own] = score[own] - next_best[sizes, each]
        place, path = sizes.copy(), []
        while place.any():
            path.append(np.where(place > 0, piece[place, each], -1))
            place -= came[place, each]
            if not came[np.maximum(place, 1), each].all():
                # A character without a piece: its chunk can't be reached and is searched alone.
                place[came[np.maximum(place, 1), each] == 0] = 0
        found = np.array(path[::-1], dtype=np.int32).T
        for k, i in enumerate(own):
            if score[i] > NONE / 2:
                pieces[i] = found[k][found[k] >= 0]
            else:
                ways = self.nbest(chunks[k], 2)
                score[i], pieces[i] = ways[0][0], np.array(ways[0][1], dtype=np.int32)
                lead[i] = ways[0][0] - ways[1][0] if len(ways) > 1 else -NONE

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the pieces spell."""
        return b"".join([self.texts[i] for i in ids]).decode()


def _mix(key, letter):
    key = (key ^ letter) * FACTOR
    return key ^ (key >> np.uint64(29))


def _hash(text: str) -> np.uint64:
    key = np.full(1, START)
    for c in text:
        key = _mix(key, np.uint64(ord(c)))
    return key[0]


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _combine(options: list[tuple[int, list]], n: int) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
    """The ``n`` best choices of one way for each chunk, as (loss, {place: ids}), the best way left out."""
    ways: list[tuple[float, dict]] = [(0.0, {})]
    for place, found in options:
        wider = [
            (loss + found[0][0] - score, changes | ({place: ids} if k else {}))
            for loss, changes in ways
            for k, (score, ids) in enumerate(found)
        ]
        ways = heapq.nsmallest(n, wider, key=lambda x: x[0])
    return ways


def segment(docs: DataFrame, model: bytes, n: int = 2) -> DataFrame:
    """(doc_id, rank, score, ids, intact): the ``n`` best segmentations of every text, the best at rank 1.

    ``ids`` are vocabulary ids; ``intact`` says that decoding them gives the
    text again.  A null or empty text has one segmentation, without pieces; a
    text with fewer ways than ``n`` has as many rows as ways.  Repeated rows
    each get their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in slices(batches, most=WORD_SLICE_BYTES):
            yield _segment_batch(vocabulary, batch, n)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, rank int, score double, ids array<int>, intact boolean"
    )


def _segment_batch(vocabulary: Vocabulary, batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    texts = [x or "" for x in batch.column("text").to_pylist()]
    chunked = [CHUNK.findall(x) for x in texts]
    ends = np.cumsum([0, *map(len, chunked)])
    codes = pa.array([c for x in chunked for c in x], pa.string()).dictionary_encode()
    different = codes.dictionary.to_pylist()
    codes = codes.indices.to_numpy()
    score, lead, counts, flat = vocabulary.viterbi(different)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    rows: dict[str, list] = {"doc": [], "rank": [], "score": [], "ids": [], "intact": []}
    for k, text in enumerate(texts):
        own = codes[ends[k] : ends[k + 1]]
        many = counts[own]
        where = np.cumsum(many) - many
        ids = flat[np.repeat(offsets[own] - where, many) + np.arange(many.sum())]
        total, intact = float(score[own].sum()), vocabulary.decode(ids.tolist()) == text
        close = np.argpartition(lead[own], n - 1)[: n - 1] if len(own) >= n else np.arange(len(own))
        options = [(int(p), vocabulary.nbest(different[own[p]], n)) for p in close] if n > 1 else []
        for rank, (loss, changes) in enumerate(_combine(options, n), 1):
            parts, done = [], 0
            for p in sorted(changes):
                parts += [ids[done : where[p]], np.array(changes[p], dtype=np.int32)]
                done = where[p] + many[p]
            rows["doc"].append(k)
            rows["intact"].append(intact and all(vocabulary.decode(x) == different[own[p]] for p, x in changes.items()))
            rows["rank"].append(rank)
            rows["score"].append(total - loss)
            rows["ids"].append(np.concatenate([*parts, ids[done:]]) if parts else ids)
    return pa.record_batch(
        [
            batch.column("doc_id").take(pa.array(rows["doc"], pa.int64())),
            pa.array(rows["rank"], pa.int32()),
            pa.array(rows["score"], pa.float64()),
            pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, rows["ids"])]), pa.int32()),
                pa.array(np.concatenate(rows["ids"]).astype(np.int32)),
            ),
            pa.array(rows["intact"], pa.bool_()),
        ],
        names=["doc_id", "rank", "score", "ids", "intact"],
    )


def document_segmentations(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The two best segmentations of every document."""
    return segment(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(model_path))


def read_model(path: str | None = None) -> bytes:
    """A serialised SentencePiece model; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
