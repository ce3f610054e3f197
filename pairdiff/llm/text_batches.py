"""Helpers for Arrow-batched text work: bounded slices of a batch, words and word shingles.

A word is a run of bytes other than ASCII white space (space, tab, newline,
vertical tab, form feed, carriage return), the same words that
``[^\\x20\\x09-\\x0D]+`` finds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 24
#: For work that holds every word of a slice as an object of its own.
WORD_SLICE_BYTES = 1 << 22


def slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        piece = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)) // most
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    out = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        out ^= hashes[k : k + len(out)]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def shingle_set(data: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``data``.

    With fewer words than ``size`` the whole sequence is the only shingle;
    without words the set is empty.
    """
    words = data.split()
    return np.unique(shingle_hashes(words, min(size, len(words)))) if words else np.empty(0, dtype=np.int64)
