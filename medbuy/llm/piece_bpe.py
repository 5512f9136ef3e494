"""SentencePiece BPE over whole texts, by a table of each prefix's last token.

BPE gives every prefix of a text a token sequence, and that of a longer prefix extends the sequence
of a shorter one by a single token. So each prefix has exactly one last token. It is found among the
vocabulary pieces that end there, which an automaton lists, as the piece that can stand next to the
last token of the prefix before it: two tokens are compatible when merging their joined characters
gives the same two tokens again. The ids are then read from the table backwards.

Texts are cut where no piece of the vocabulary can reach across, and equal parts are encoded once.
Characters outside the vocabulary become one id per UTF-8 byte, or the unknown id if the model has no
byte pieces. Normalization and decoding are the model's own.

A null text counts as empty and has no ids. Every row gives one row, in any order; repeated rows and
ids stay, and columns other than the two named ones are not read.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
_MOST_PARTS, _MOST_PAIRS, _SLICE = 1_000_000, 500_000, 256


class PrefixTable(dict):
    """Token ids, as bytes of 32-bit integers, of parts of normalized text; new parts are encoded on first use."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, bytes] = {}  # of each piece
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        for i in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif self.processor.is_unused(i):
                raise ValueError(f"piece {i} is unused; such models are not supported")
            elif not (self.processor.is_control(i) or self.processor.is_unknown(i)):
                self.ids[piece], self.scores[piece] = np.int32(i).tobytes(), self.processor.get_score(i)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.parts = re.compile(self._part_pattern())

    def _part_pattern(self) -> str:
        """Parts of text that no piece connects: words with the spaces before them, cut off from line ends and symbols."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return "(?s:.+)"
        joined = {a + b for piece in self.ids for a, b in pairwise(piece)}
        ends = []  # an ASCII letter and a symbol after it that no piece connects
        for symbol in [*string.punctuation, "\n"]:
            free = "".join(c for c in string.ascii_letters if c + symbol not in joined)
            ends += [f"(?<=[{free}])(?={re.escape(symbol)})"] if free else []
        line = "" if any("\n" in pair for pair in joined) else "\n"
        return f"{SPACE}*+[a-zA-Z]++(?:{'|'.join([f'(?={SPACE})', *ends])})|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + f"|{line}" * bool(line)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _MOST_PARTS:
            self.clear()
        last, end, ids = self._last_tokens(part), len(part), []
        while end:
            token = last[end]
            ids.append(self.ids.get(token) or self._outside(token))
            end -= len(token)
        ids = self[part] = b"".join(reversed(ids))
        return ids

    def _outside(self, character: str) -> bytes:
        """Ids of a character that is no piece."""
        return np.array([self.bytes[b] for b in character.encode()] if self.bytes else [self.processor.unk_id()], np.int32).tobytes()

    def _last_tokens(self, part: str) -> list[str]:
        """For each n, the last token of the first n characters; a character that ends no piece stands alone."""
        last = ["", *part]
        found = 0  # the last prefix whose token is known to be a piece
        for at, piece in self.automaton.iter(part):
            if at + 1 == found:
                continue
            pair = last[at + 1 - len(piece)], piece
            fits = self.compatible.get(pair)
            if fits is None:
                fits = self._are_compatible(*pair)
            if fits:
                found = at + 1
                last[found] = piece
        return last

    def _are_compatible(self, left: str, right: str) -> bool:
        if len(self.compatible) >= _MOST_PAIRS:
            self.compatible.clear()
        fits = self.compatible[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return fits

    def merged(self, text: str) -> list[str]:
        """The text's characters after all merges, best score first and leftmost among equals."""
        tokens, score = list(text), self.scores.get
        gains = [score(a + b, -np.inf) for a, b in pairwise(tokens)]
        while gains and (best := max(gains)) > -np.inf:
            i = gains.index(best)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(tokens[i - 1] + tokens[i], -np.inf)
            if i < len(gains):
                gains[i] = score(tokens[i] + tokens[i + 1], -np.inf)
        return tokens

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.parts.findall(self.processor.normalize(text)))), np.int32)


_tables: dict[int, PrefixTable] = {}


def task_table(model: bytes) -> PrefixTable:
    """This Python worker's table; tasks that follow each other in a worker share it."""
    key = hash(model)
    if key not in _tables:
        _tables.clear()
        _tables[key] = PrefixTable(model)
    return _tables[key]


def _encoded(texts: pa.Array, model: bytes) -> pa.Array:
    table = task_table(model)
    ids = [table.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def _decoded(ids: pa.Array, model: bytes) -> pa.Array:
    decode = task_table(model).processor.decode
    return pa.array((decode(own.values.to_numpy().tolist()) if own.is_valid else "" for own in ids), pa.string())


def _mapped(rows: DataFrame, schema: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """(id, value) rows with the columns that `compute` makes of the values, a few rows at a time to save memory."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _SLICE):
                part = batch.slice(first, _SLICE)
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(part.column(1))], names=names)

    return rows.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) of every whole text, without begin and end ids; `model` is a model file's content."""
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return _mapped(texts, "doc_id long, ids array<int>", lambda column: [_encoded(column, model)])


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids), as the model decodes them; null ids count as none."""
    ids = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return _mapped(ids, "doc_id long, ids array<int>, text string", lambda column: [column, _decoded(column, model)])


def round_trip(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids, text): the ids of every whole text, and the text decoded from them, in one pass."""

    def compute(column: pa.Array) -> list[pa.Array]:
        ids = _encoded(column, model)
        return [ids, _decoded(ids, model)]

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return _mapped(texts, "doc_id long, ids array<int>, text string", compute)
