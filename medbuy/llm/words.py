"""Words of whole Arrow text columns as numpy arrays: spans, hashes and runs of words.

A word is a longest run of bytes outside ASCII white space (`[\\x20\\x09-\\x0D]`). All functions
work on the UTF-8 bytes of many rows at once, in slices of bounded size, so no Python loop runs
over characters or words. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

# White space 0, ASCII letters, ASCII symbols, and all other bytes (digits, apostrophe, non-ASCII).
_LETTER, _SYMBOL, _OTHER = 1, 4, 16
_KINDS = np.array([0 if SPACE[b] else _LETTER if chr(b).isalpha() else _SYMBOL if chr(b) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" else _OTHER
                   for b in range(128)] + [_OTHER] * 128, np.uint8)

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented Latin-1 capitals in lower case."""
    out = LOWER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][accented] += 32
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different inputs keep different outputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _base_powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of an odd base and of its inverse, modulo 2^64."""
    if base not in _powers or len(_powers[base][0]) <= n:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(max(n, SLICE_BYTES) + 1, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[base] = (both[0], both[1])
    return _powers[base]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span, from one running sum."""
    powers, inverses = _base_powers(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span."""
    return span_hashes(_BYTE_CODES[data], starts, ends, _BYTE_BASE)


@dataclass
class Words:
    """The words of rows `first` to `first + rows` of a batch; word i is data[starts[i]:ends[i]]."""

    first: int
    rows: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # row of each word, counted from `first`
    bounds: np.ndarray  # words of row r are bounds[r]:bounds[r + 1]

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, optionally with A-Z lower-cased."""
        return byte_hashes(LOWER[self.data] if lower else self.data, self.starts, self.ends)


def run_hashes(words: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hash of the run of `length` consecutive word hashes at each start."""
    return span_hashes(words, starts, starts + length, _WORD_BASE)


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Every position where a run of `length` words fits within its row."""
    fits = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(fits)[:-1])), fits) + np.arange(fits.sum())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets into them; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most `most` bytes together, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last


def column_words(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every row of a text column, slice by slice."""
    for first, own, at in _slices(column, most):
        space = SPACE[own]
        cut = np.ones(len(own) + 1, bool)  # whether a word can start or end before byte i
        cut[1:-1] = space[1:] != space[:-1]
        cut[at] = True
        starts, ends = np.flatnonzero(~space & cut[:-1]), np.flatnonzero(~space & cut[1:]) + 1
        yield _spans(first, own, at, starts, ends)


def column_pieces(column: pa.Array, spaces: bool, most: int = SLICE_BYTES) -> Iterator[Words]:
    """Pieces of text that a tokenizer with the usual split pattern encodes independently.

    Text is cut between an ASCII letter and an ASCII symbol, and at white space. With `spaces`,
    white space stays at the front of the piece it precedes; otherwise it is left out. No cut is
    made next to apostrophes, digits or anything else whose split depends on its neighbours.
    """
    for first, own, at in _slices(column, most):
        kind = _KINDS[own]
        cut = np.ones(len(own) + 1, bool)
        pair = kind[:-1] + kind[1:]
        cut[1:-1] = pair == _LETTER + _SYMBOL
        space = kind == 0
        if spaces:
            before = np.ones(len(own), bool)  # a cut before a space needs a character before it that is no space
            before[1:] = (own[:-1] < 128) & ~space[:-1]
            before[2:] |= (own[:-2] >= 0xC3) & (own[:-2] < 0xE0)
            cut[:-1] |= space & before
            cut[at] = True
            starts = np.flatnonzero(cut[:-1])
            yield _spans(first, own, at, starts, np.append(starts[1:], len(own)) if len(starts) else starts)
        else:
            cut[1:-1] |= space[1:] != space[:-1]
            cut[at] = True
            yield _spans(first, own, at, np.flatnonzero(~space & cut[:-1]), np.flatnonzero(~space & cut[1:]) + 1)


def _slices(column: pa.Array, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets, most):
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _spans(first: int, data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
    bounds = np.searchsorted(starts, at)
    return Words(first, len(at) - 1, data, starts, ends, np.repeat(np.arange(len(at) - 1), np.diff(bounds)), bounds)
