"""Text quality from a convolutional network over raw bytes, trained and run in numpy.

The network slides learned filters over the bytes of the whole document. Each filter keeps its
highest response within every chunk of 256 positions; chunks overlap by the filter width, so no
pattern is cut. The mean and the maximum over the chunks feed one logistic output, the probability
that the text is of good quality.

A null or empty text is a single padding chunk and gets the same score as any other empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medbuy.llm.texts import Adam, each_batch, map_texts, sigmoid
from medbuy.llm.words import text_bytes

WIDTH, CHUNK, FILTERS = 6, 256, 16
_OFFSETS = np.arange(CHUNK + WIDTH - 1)


@dataclass
class ByteNetwork:
    """`filters[j, b]` is what byte b at offset j of a window adds to each filter's response."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    pairs: list[np.ndarray] | None = None  # for scoring: the sums of two neighbouring offsets, by both bytes

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality for each whole text."""
        if self.pairs is None:
            self.pairs = [(a[:, None] + b[None]).reshape(-1, FILTERS) for a, b in zip(self.filters[::2], self.filters[1::2], strict=True)]
        data, offsets = text_bytes(column)
        sums, tops = np.zeros((len(column), FILTERS)), np.full((len(column), FILTERS), -np.inf)
        for rows, windows, valid in _chunks(data, offsets, 64):
            peaks = self.responses(windows, valid).max(axis=1)
            np.add.at(sums, rows, peaks)
            np.maximum.at(tops, rows, peaks)
        return self.combine(sums / np.maximum(_chunk_counts(offsets), 1)[:, None], tops)

    def responses(self, windows: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Response of each filter at each position of each chunk; rectified, and 0 past the text."""
        if self.pairs is None:
            total = np.take(self.filters[0], windows[:, :CHUNK], axis=0)
            for j in range(1, WIDTH):
                total += np.take(self.filters[j], windows[:, j : j + CHUNK], axis=0)
        else:
            both = windows[:, :-1] * 256 + windows[:, 1:]
            total = np.take(self.pairs[0], both[:, :CHUNK], axis=0)
            for j in range(1, WIDTH // 2):
                total += np.take(self.pairs[j], both[:, 2 * j : 2 * j + CHUNK], axis=0)
        total += self.bias
        np.maximum(total, 0, out=total)
        short = np.flatnonzero(valid < CHUNK)
        total[short] *= (_OFFSETS[:CHUNK] < valid[short, None])[:, :, None]
        return total

    def combine(self, means: np.ndarray, tops: np.ndarray) -> np.ndarray:
        return sigmoid(np.hstack([means, tops]) @ self.output + self.output_bias[0])


def _chunk_counts(offsets: np.ndarray) -> np.ndarray:
    return np.maximum(-(-np.diff(offsets) // CHUNK), 1)


def _chunks(data: np.ndarray, offsets: np.ndarray, group: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of chunks: their rows, their bytes with the overlap, and how many positions hold text."""
    counts = _chunk_counts(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start, end = offsets[:-1][row] + within * CHUNK, offsets[1:][row]
    for first in range(0, len(row), group):
        s, e = start[first : first + group], end[first : first + group]
        at = s[:, None] + _OFFSETS
        windows = np.where(at < e[:, None], data[np.minimum(at, len(data) - 1)] if len(data) else 0, 0).astype(np.int64)
        yield row[first : first + group], windows, np.minimum(np.maximum(e - s, 1), CHUNK)


def train(column: pa.Array, labels: np.ndarray, epochs: int = 12, batch: int = 32, seed: int = 7) -> ByteNetwork:
    """Fit the network to whole labelled texts; a maximum passes its gradient to one window only."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      rng.normal(0, 0.1, 2 * FILTERS), np.zeros(1))
    if not len(labels):
        return net
    share = np.clip(labels.mean(), 0.01, 0.99)
    net.output_bias[0] = np.log(share / (1 - share))
    adam = Adam([net.filters, net.bias, net.output, net.output_bias], 0.01)
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for first in range(0, len(order), batch):
            pick = np.sort(order[first : first + batch])
            data, offsets = text_bytes(column.take(pa.array(pick)))
            adam.update(_gradients(net, data, offsets, labels[pick]))
    return net


def _gradients(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    counts = _chunk_counts(offsets)
    peaks, places, rows, bytes_at = [], [], [], []
    for row, windows, valid in _chunks(data, offsets, 512):
        response = net.responses(windows, valid)
        place = response.argmax(axis=1)
        peaks.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
        places.append(place)
        rows.append(row)
        bytes_at.append(windows)
    peak, place, row, windows = map(np.concatenate, (peaks, places, rows, bytes_at))
    begins = np.cumsum(counts) - counts
    means, tops = np.add.reduceat(peak, begins) / counts[:, None], np.maximum.reduceat(peak, begins)
    error = (net.combine(means, tops) - labels) / len(labels)
    back = error[:, None] / counts[:, None] * net.output[:FILTERS]
    chunk = back[row] + np.where(peak == tops[row], error[row, None] * net.output[FILTERS:], 0)
    chunk *= peak > 0
    filters = np.zeros_like(net.filters)
    which = np.broadcast_to(np.arange(FILTERS), place.shape)
    for j in range(WIDTH):
        np.add.at(filters[j], (np.take_along_axis(windows, place + j, 1), which), chunk)
    return [filters, chunk.sum(axis=0).astype(np.float32), np.hstack([means, tops]).T @ error + 1e-4 * net.output, error.sum(keepdims=True)]


def score_quality(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of `docs`, repeated rows included."""
    return map_texts(docs, id_column, text_column, "doc_id long, score double", lambda ids, texts: [ids, network.score(texts)])


def good_documents(docs: DataFrame, network: ByteNetwork, least: float, text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores at least `least`, with all their columns."""
    at = docs.columns.index(text_column)

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(network.score(batch.column(at)) >= least))

    return docs.mapInArrow(partial(each_batch, choose), docs.schema)
