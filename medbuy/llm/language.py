"""Language identification from averaged embeddings of hashed subwords.

A text's byte sequences of length 2 to 4 (lower-cased, white space included, so word edges count)
are hashed into a table of embeddings; their average feeds a linear softmax. Both are trained by
stochastic gradient descent in numpy. As the output is linear in the average, the two layers are
multiplied after training, so scoring adds one short row per subword.

Calibration: a part of the sample that is kept out of training sets the temperature of the
probabilities and the lowest probability at which a prediction is trusted; below it a text is marked
`rejected`. A null text, or one without any letter, is `und` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.llm.texts import map_texts
from medbuy.llm.words import lower_bytes, row_slices, text_bytes

BUCKETS, DIMENSIONS, SIZES = 1 << 15, 16, (2, 3, 4)
UNKNOWN = "und"


def subwords(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the bucket of the subword that starts at each byte."""
    low = lower_bytes(data).astype(np.uint32)
    code = low
    for size in range(2, max(SIZES) + 1):
        code = code[:-1] | low[size - 1 :] << np.uint32(8 * (size - 1))
        if size in SIZES:
            yield size, ((code ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # what each bucket adds to each language's average
    bias: np.ndarray
    temperature: float = 1.0
    trusted: float = 0.0

    def logits(self, column: pa.Array) -> np.ndarray:
        """Uncalibrated scores of each whole text."""
        data, offsets = text_bytes(column)
        totals, counts = np.zeros((len(column), len(self.languages))), np.zeros(len(column))
        for first, last in row_slices(offsets, 1 << 19):
            at = offsets[first : last + 1] - offsets[first]
            for size, buckets in subwords(data[offsets[first] : offsets[last]]):
                fits = np.flatnonzero(np.diff(at) >= size)
                if len(fits):
                    edges = np.stack([at[fits], at[fits + 1] - size + 1], 1).ravel()
                    values = np.vstack([self.weights[buckets], np.zeros((1, len(self.languages)), np.float32)])
                    totals[first + fits] += np.add.reduceat(values, edges)[::2]
                    counts[first + fits] += edges[1::2] - edges[::2]
        return totals / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return softmax(self.logits(column) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(column: pa.Array, languages: list[str], epochs: int = 6, seed: int = 3) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts, and calibrate on the others."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    label = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(label))
    kept_out, learned = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings, output, bias = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.3, (DIMENSIONS, len(names))), np.zeros(len(names))
    bags = {i: _bag(column[int(i)].as_py()) for i in learned}
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            buckets, share = bags[i]
            average = share @ embeddings[buckets]
            error = softmax(average @ output + bias)
            error[label[i]] -= 1
            back = output @ error
            output -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            embeddings[buckets] -= rate * 50 * share[:, None] * back
    model = LanguageModel(names, (embeddings @ output).astype(np.float32), bias)
    if len(kept_out):
        _calibrate(model, model.logits(column.take(pa.array(kept_out))), label[kept_out])
    return model


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    buckets, counts = np.unique(np.concatenate([b for _, b in subwords(data)]), return_counts=True) if len(data) >= max(SIZES) else (np.zeros(0, int), np.zeros(0))
    return buckets, counts / max(counts.sum(), 1)


def _calibrate(model: LanguageModel, logits: np.ndarray, label: np.ndarray) -> None:
    """Temperature by likelihood; trust from the level at which a hundredth of right answers is lost."""
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(label)), label] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    best = softmax(logits / model.temperature)
    right = best.max(axis=1)[best.argmax(axis=1) == label]
    model.trusted = float(np.quantile(right, 0.01)) if len(right) else 0.0


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of `docs`."""
    names = pa.array(model.languages)

    def compute(ids: pa.Array, texts: pa.Array) -> list:
        chance = model.probabilities(texts)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        score = np.where(letters.to_numpy(zero_copy_only=False), chance.max(axis=1), 0.0)
        found = pc.if_else(letters, names.take(pa.array(chance.argmax(axis=1))), UNKNOWN)
        return [ids, found, score, score < model.trusted]

    return map_texts(docs, id_column, text_column, "doc_id long, lang_pred string, score double, rejected boolean", compute)


def language_sample(docs: DataFrame, learn, most_rows: int) -> tuple[pa.Array, list[str]]:
    """At most `most_rows` texts with their known language, chosen by a hash of their id.

    The ids are chosen first, on narrow rows, so texts are read only for the sample.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.coalesce(learn(F.col("doc_id")), F.lit(False)))
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).distinct()
    rows = known.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    return rows["text"].combine_chunks(), rows["lang"].to_pylist()
