"""Toxicity of texts whose words may be disguised by look-alike characters, spacing or repetition.

Noisy-channel restoration: a disguised word is a lattice in which each character stands for one of
several letters, for a repeat of the letter before it, or for a mere separator. A Viterbi search
takes the path that a character trigram model of the whole corpus, together with the cost of each
disguise, finds likeliest. In a run of single characters, as in `a b 4 d one`, the search also places
the breaks between words. Words with one path only are kept as they are, so the search runs once per
distinct word of a task that may be disguised. In a run of short pieces of two letters or more, as in
`br ea d`, each space is a step of its own: it is dropped unless a break there is clearly likelier.

Then a logistic model counts the words and word beginnings that labelled texts showed to mark toxic
ones. It looks at each word both as written and as restored, so that a wrong restoration hides
nothing. As short words tell little about where breaks belong, a run is also read without breaks, from
each of its letters on. A mark counts once for all forms of a word or run. A null or empty text has no words and gets the score of a
text without any marks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.llm.texts import map_texts, sigmoid
from medbuy.llm.words import Words, byte_hashes, column_words, lower_bytes

# Letters that digits and symbols stand for in disguised words.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
# A space within a word is put there on purpose, so it may make the letters around it this much unlikelier.
SPACE_SLACK, LONGEST_PIECE, MOST_PIECES = 3.0, 6, 4
SUBSTITUTE_COST, SEPARATOR_COST, REPEAT_COST = 1.0, 0.7, 0.7
DROPPED_DIGIT_COST = 15.0
# Accented letters count as their base letter in the character model.
BASE_LETTERS = dict(zip("àáâãäåçèéêëìíîïñòóôõöùúûüýß", "aaaaaaceeeeiiiinooooouuuuys", strict=True))
_TO_BASE, _REPEATED = str.maketrans(BASE_LETTERS), re.compile(r"(.)\1")
PREFIXES = (5, 6, 7, 8)
MARKS = 1024
CHANCE, CLEAR_WEIGHT, CLEAR_PENALTY = 1e-8, 0.5, 0.05
_CACHE_WORDS = 500_000

_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_IS_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_IS_LOOK_ALIKE = np.array([chr(b) in LOOK_ALIKES for b in range(256)])
_CODE = np.array([b - 96 if 97 <= b <= 122 else 0 for b in range(256)])


def letter_counts(column: pa.Array) -> np.ndarray:
    """How often each letter follows each pair of letters; 0 is the edge of a word."""
    counts = np.zeros(27**3, np.int64)
    for words in column_words(column):
        data = lower_bytes(words.data)
        codes = np.where(words_mask(words), _CODE[data], 0)
        counts += np.bincount((codes[:-2] * 27 + codes[1:-1]) * 27 + codes[2:], minlength=27**3) if len(codes) > 2 else 0
    return counts


def words_mask(words: Words) -> np.ndarray:
    """Bytes that belong to the words, and not to white space between them."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    return np.cumsum(inside[:-1]) > 0


def character_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Negative log probability of each letter after each pair of letters, from every text of `docs`.

    Each task adds up its own counts, so at most 27^3 rows per task are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            total += letter_counts(batch.column(0))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])

    rows = (
        docs.select(F.col(text_column).cast("string")).mapInArrow(count, "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(27**3)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return letter_costs(counts)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Costs from counts; pairs that are rarely seen lean on the single letter before."""
    cube = counts.reshape(27, 27, 27)
    pairs = cube.sum(axis=0) + 0.1
    pairs /= pairs.sum(axis=1, keepdims=True)
    return -np.log((cube + 5 * pairs) / (cube.sum(axis=2, keepdims=True) + 5))


def restore_word(word: str, costs: np.ndarray) -> str:
    """The likeliest plain word behind a lower-case disguised one.

    A space may be a break between two words or nothing at all.
    """
    if word.isalpha() and not _REPEATED.search(word):
        return word.translate(_TO_BASE)  # the only path
    cost_of = costs.item
    paths = {(0, 0, ""): (0.0, None)}  # the last two letters and the last character kept; cost and letters so far
    for c in word:
        drop, options = _readings(c)
        step: dict = {}
        for (a, b, last), (cost, letters) in paths.items():
            if drop is not None:
                _keep(step, (a, b, last), cost + drop, letters)
            elif c == last:
                _keep(step, (a, b, last), cost + REPEAT_COST, letters)
            for letter, code, extra in options:
                _keep(step, (b, code, c), cost + extra + cost_of(a, b, code), (letters, letter))
        paths = step
    _, letters = min(((cost + cost_of(a, b, 0), letters) for (a, b, _), (cost, letters) in paths.items()), key=lambda x: x[0])
    out = []
    while letters:
        letters, letter = letters
        out.append(letter)
    return "".join(reversed(out))


@lru_cache(4096)
def _readings(c: str) -> tuple[float | None, list[tuple[str, int, float]]]:
    """The cost of leaving a character out, if it is no letter, and the letters it may stand for, with their codes and costs."""
    if c == " ":
        return 0.0, [(" ", 0, 0.0)]
    own = BASE_LETTERS.get(c, c)
    options = [(l, ord(l) - 96 if "a" <= l <= "z" else 0, 0.0 if l == own else SUBSTITUTE_COST) for l in (LOOK_ALIKES.get(c) or (own if c.isalpha() else ""))]
    return None if c.isalpha() else DROPPED_DIGIT_COST if c.isdigit() else SEPARATOR_COST, options


def _keep(paths: dict, state: tuple, cost: float, letters: tuple | None) -> None:
    if state not in paths or cost < paths[state][0]:
        paths[state] = (cost, letters)


@dataclass
class Restorer:
    """Restored words of whole text columns; distinct disguised words are decoded once."""

    costs: np.ndarray
    known: dict[bytes, str] = field(default_factory=dict)

    def words(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(row, word, bytes, starts, ends) of all words as written and, where that differs, as restored.

        All forms of a word have the same number in `word`, and so have those of a run of single characters.
        """
        for words in column_words(column):
            data = lower_bytes(words.data)
            starts, ends, hidden = _cores(data, words)
            written = np.flatnonzero(ends > starts)
            rows, owners, places, texts, size = [words.row[written]], [written], [], [], len(data)

            hidden = np.flatnonzero(hidden)
            _, first, same = np.unique(byte_hashes(data, starts[hidden], ends[hidden]), return_index=True, return_inverse=True)
            edges, changed = [size], []
            for i in hidden[first]:
                word = data[starts[i] : ends[i]].tobytes()
                text = self.restore(word).encode()
                changed.append(text != word and text != b"")
                texts.append(text)
                edges.append(edges[-1] + len(text))
            kept = np.array(changed, bool)[same]
            rows.append(words.row[hidden[kept]])
            owners.append(hidden[kept])
            places.append((np.array(edges)[same[kept]], np.array(edges)[same[kept] + 1]))

            size, run_rows, run_owners, run_places = edges[-1], [], [], []
            for first_word, run in _spaced(data, words, starts, ends):
                whole = self.restore(run.replace(b" ", b"")).encode()
                parted = self.restore(run).encode()
                texts += [whole, parted]
                forms = [(size + i, size + len(whole)) for i in range(len(whole) - 1)]
                size += len(whole)
                forms += [(size + m.start(), size + m.end()) for m in re.finditer(rb"[^ ]{2,}", parted)]  # single letters are there as written
                size += len(parted)
                run_rows += [words.row[first_word]] * len(forms)
                run_owners += [len(words.starts) + first_word] * len(forms)
                run_places += forms
            owner, letters, low, high = _rejoined(data, words, starts, ends, self.costs)
            texts.append(letters)
            rows.append(words.row[owner])
            owners.append(owner)
            places.append((size + low, size + high))
            rows.append(np.array(run_rows, np.int64))
            owners.append(np.array(run_owners, np.int64))
            places.append(np.array(run_places, np.int64).reshape(-1, 2).T)

            yield (words.first + np.concatenate(rows), np.concatenate(owners), np.concatenate([data, np.frombuffer(b"".join(texts) + b" ", np.uint8)]),
                   np.concatenate([starts[written], *(p[0] for p in places)]), np.concatenate([ends[written], *(p[1] for p in places)]))

    def restore(self, word: bytes) -> str:
        if word not in self.known:
            if len(self.known) >= _CACHE_WORDS:
                self.known.clear()
            self.known[word] = restore_word(word.decode("utf-8", "ignore"), self.costs)
        return self.known[word]


def _cores(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words without the symbols around them, and which of them may be disguised."""
    if not len(words.starts):
        return words.starts, words.ends, np.zeros(0, bool)
    letter, digit = _IS_LETTER[data], _IS_DIGIT[data]
    core = letter | digit
    core[:-1] |= np.isin(data[:-1], list(b"$@!|")) & letter[1:]  # as in $tupid
    core[1:] |= np.isin(data[1:], list(b"$")) & letter[:-1] & np.append(~np.isin(data[2:], list(b"$")), True)
    at = np.flatnonzero(core)
    if not len(at):
        return words.starts, words.starts, np.zeros(len(words.starts), bool)
    low, high = np.searchsorted(at, words.starts), np.searchsorted(at, words.ends)
    some = high > low
    starts = np.where(some, at[np.minimum(low, len(at) - 1)], words.starts)
    ends = np.where(some, at[np.maximum(high - 1, 0)] + 1, words.starts)
    sums = lambda mask: np.concatenate(([0], np.cumsum(mask)))
    letters, double = sums(letter), np.zeros(len(data), bool)
    double[1:] = (data[1:] == data[:-1]) & (_CODE[data[1:]] > 0)
    doubles, accents = sums(double), sums(data == 0xC3)
    n = letters[ends] - letters[starts]
    return starts, ends, some & (n > 0) & ((n < ends - starts) | (doubles[ends] > doubles[np.minimum(starts + 1, ends)]) | (accents[ends] > accents[starts]))


def _spaced(data: np.ndarray, words: Words, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Runs of at least three words of one character each within a row, as in `b 4 d`: first word and characters.

    The characters are letters or look-alikes, at least one of them a letter.
    """
    if not len(starts):
        return
    symbol = (ends == starts) & (words.ends - words.starts == 1) & _IS_LOOK_ALIKE[data[words.starts]]
    starts, ends = np.where(symbol, words.starts, starts), np.where(symbol, words.ends, ends)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    single = characters[ends] - characters[starts] == 1
    joined = np.zeros(len(single) + 1, bool)
    joined[1:-1] = single[1:] & single[:-1] & (words.row[1:] == words.row[:-1])
    edge = np.flatnonzero(np.diff(joined.astype(np.int8)))
    for a, b in zip(edge[::2].tolist(), (edge[1::2] + 1).tolist(), strict=True):
        if b - a >= 3 and _IS_LETTER[data[starts[a:b]]].any():
            yield a, b" ".join(data[i:j].tobytes() for i, j in zip(starts[a:b], ends[a:b], strict=True))


def _rejoined(data: np.ndarray, words: Words, starts: np.ndarray, ends: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    """Runs of neighbouring pieces that may be one word: first piece, and the letters of all pieces with each run's place in them."""
    sizes, letters = ends - starts, np.concatenate(([0], np.cumsum(_CODE[data] > 0)))
    piece = np.flatnonzero((sizes >= 2) & (sizes <= LONGEST_PIECE) & (letters[ends] - letters[starts] == sizes))
    if len(piece) < 2:
        return np.zeros(0, np.int64), b"", np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = piece[:-1], piece[1:]
    near = (b == a + 1) & (words.row[a] == words.row[b]) & (ends[a] == words.ends[a]) & (starts[b] == words.starts[b])
    x, y, z, w = (_CODE[data[at]] for at in (ends[a] - 2, ends[a] - 1, starts[b], starts[b] + 1))
    apart, joined = costs[x, y, 0] + costs[y, 0, z] + costs[0, z, w], costs[x, y, z] + costs[y, z, w]
    near &= joined <= apart + SPACE_SLACK
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[piece]] += 1
    inside[ends[piece]] -= 1
    edges = np.concatenate(([0], np.cumsum(sizes[piece])))
    first, last, linked = [], [], near
    for more in range(1, MOST_PIECES):
        at = np.flatnonzero(linked)
        first.append(at)
        last.append(at + more + 1)
        linked = linked[:-1] & near[more:]
    first, last = np.concatenate(first), np.concatenate(last)
    return piece[first], data[np.cumsum(inside[:-1]) > 0].tobytes(), edges[first], edges[last]


def _marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the whole words and of their beginnings, with the words they belong to."""
    yield np.arange(len(starts)), byte_hashes(data, starts, ends) ^ np.uint64(1)
    for size in PREFIXES:
        long = np.flatnonzero(ends - starts >= size)
        yield long, byte_hashes(data, starts[long], starts[long] + size)


@dataclass
class ToxicityModel:
    costs: np.ndarray
    marks: np.ndarray  # sorted hashes of the words and beginnings that count
    weights: np.ndarray  # one per mark, and the last for holding any clear mark
    bias: float
    clear: np.ndarray  # weighty marks that only toxic texts hold, too many of them for chance

    def features(self, counts: np.ndarray) -> np.ndarray:
        return np.hstack([counts, (counts[:, self.clear] > 0).any(1)[:, None]])

    def counts(self, column: pa.Array, restorer: Restorer) -> np.ndarray:
        found = np.zeros(len(column) * len(self.marks))
        maybe = np.zeros(1 << 16, bool)
        maybe[self.marks >> np.uint64(48)] = True
        for row, owner, data, starts, ends in restorer.words(column):
            for word, hashes in _marks(data, starts, ends):
                hit = np.flatnonzero(maybe[hashes >> np.uint64(48)])
                at = np.minimum(np.searchsorted(self.marks, hashes[hit]), len(self.marks) - 1)
                same = self.marks[at] == hashes[hit]
                word, at = word[hit[same]], at[same]
                _, once = np.unique(owner[word] * len(self.marks) + at, return_index=True)
                np.add.at(found, row[word[once]] * len(self.marks) + at[once], 1)
        return np.log1p(found.reshape(len(column), len(self.marks)))

    def score(self, column: pa.Array, restorer: Restorer) -> np.ndarray:
        return sigmoid(self.features(self.counts(column, restorer)) @ self.weights + self.bias)


def _distinct_marks(column: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """The different marks of every text: its row and the mark's hash."""
    rows, hashes = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for row, _, data, starts, ends in restorer.words(column):
        pairs = [(row[word].astype(np.int32), own) for word, own in _marks(data, starts, ends)]
        row, own = (np.concatenate(part) for part in zip(*pairs, strict=True))
        order = np.lexsort((own, row))
        row, own = row[order], own[order]
        new = np.append(True, (row[1:] != row[:-1]) | (own[1:] != own[:-1]))[: len(row)]
        rows.append(row[new])
        hashes.append(own[new])
    return np.concatenate(rows), np.concatenate(hashes)


def train(column: pa.Array, labels: np.ndarray, costs: np.ndarray, marks: int = MARKS) -> ToxicityModel:
    """Choose the marks that best tell the labelled texts apart, and weigh them by logistic regression."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = ToxicityModel(costs, np.zeros(1, np.uint64), np.zeros(2), float(np.log(share / (1 - share))), np.zeros(1, bool))
    if not len(labels) or labels.min() == labels.max():
        return model
    restorer = Restorer(costs)
    row, mark = _distinct_marks(column, restorer)
    names, code = np.unique(mark, return_inverse=True)
    toxic = labels[row] == 1
    a, b = np.bincount(code[toxic], minlength=len(names)), np.bincount(code[~toxic], minlength=len(names))
    n1, n0 = labels.sum(), (1 - labels).sum()
    pooled = (a + b) / (n1 + n0)
    z = (a / n1 - b / n0) / np.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0) + 1e-9)
    chosen = np.sort(np.argsort(-z, kind="stable")[:marks])  # names are sorted, so the marks are too
    model.marks, model.clear = names[chosen], np.zeros(len(chosen), bool)
    # A word that copies of one toxic text share looks clear as well, but the other marks there leave it no weight.
    counts = model.counts(column, restorer)
    first, _ = _logistic(model.features(counts), labels)
    model.clear = (b[chosen] == 0) & (share ** a[chosen] < CHANCE) & (first[:-1] >= CLEAR_WEIGHT)
    model.weights, model.bias = _logistic(model.features(counts), labels)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton steps; the last feature, any clear mark, is hardly held back."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-2:] = CLEAR_PENALTY, 1e-6
    for _ in range(steps):
        p = sigmoid(x @ w)
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of `docs`, repeated rows included."""
    restorer = Restorer(model.costs)
    return map_texts(docs, id_column, text_column, "doc_id long, score double", lambda ids, texts: [ids, model.score(texts, restorer)])
