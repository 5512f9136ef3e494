"""Word shingles and their MinHash signatures, from whole Arrow text columns.

Words are runs without ASCII white space, with A-Z lower-cased. A text's shingles are its distinct
runs of five words; a shorter text is one shingle, and a text without words has none.

Signatures use one permutation: the hash range is cut into 256 bins, and each bin keeps the smallest
hash that falls into it. An empty bin borrows from a bin drawn by its own sequence of draws, the
same for every text, until it meets a filled one (optimal densification), so equal bins of two texts
still agree as often as the texts are similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from medbuy.llm.words import Words, column_words, mix, run_hashes, run_starts

SIZE, BINS, BANDS = 5, 256, 32
ROWS = BINS // BANDS


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, bounds) per slice: row first + r has the sorted hashes[bounds[r]:bounds[r + 1]]."""
    for words in column_words(column):
        hashes, edges = _shingles(words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        yield words.first, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    own = words.hashes(lower=True)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SIZE))
    starts, lengths = run_starts(words.bounds, SIZE), np.full(0, SIZE)
    lengths = np.full(len(starts), SIZE)
    if len(short):
        at = np.searchsorted(starts, words.bounds[short])
        starts, lengths = np.insert(starts, at, words.bounds[short]), np.insert(lengths, at, sizes[short])
    return run_hashes(own, starts, lengths), np.searchsorted(starts, words.bounds)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 256 values per text; rows of texts without shingles stay 0."""
    rows = len(bounds) - 1
    cell = np.repeat(np.arange(rows), np.diff(bounds)) * BINS + (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # hashes are sorted within a text, so bins are too
    values, filled = np.zeros(rows * BINS, np.uint64), np.zeros(rows * BINS, bool)
    values[cell[first]], filled[cell[first]] = hashes[first], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, BINS))
    out, attempt = values.copy(), 0
    while len(empty):
        draw = mix((empty % BINS + BINS * attempt + 1).astype(np.uint64)) % np.uint64(BINS)
        source = empty // BINS * BINS + draw.astype(np.int64)
        found = filled[source]
        out[empty[found]] = values[source[found]]
        empty, attempt = empty[~found], attempt + 1
    return out.reshape(rows, BINS)


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key per band of a signature; two texts share it when all values of the band agree."""
    bands = signature.shape[1] // rows
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for j in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys.view(np.int64)


def set_digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
