"""Token ids of whole text columns, with each distinct piece of text encoded once.

A tokenizer of the `tokenizers` library encodes the pieces of `column_pieces` independently of each
other, so the ids of a text are those of its pieces in a row. Pieces repeat often; a table of the
pieces seen so far makes encoding several times faster than encoding every text afresh.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from medbuy.llm.words import Words, column_pieces

_SLOTS = 1 << 20
_MOST_PIECES = 1_000_000


class PieceEncoder:
    """Encodes text columns with one tokenizer; `spaces` says whether white space has tokens."""

    def __init__(self, tokenizer_json: str, spaces: bool, lower: bool):
        # A task has one core; each thread of the library would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.spaces, self.lower = spaces, lower
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entries = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        # Every piece's hash, ascending, and its entry; `keys` and `entries` hold the latest piece of each slot.
        self.hashes, self.owners = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.int32), 0
        self.begins, self.counts, self.pieces = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64), 0

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, bounds) per slice of rows: row first + r has ids[bounds[r]:bounds[r + 1]]."""
        for words in column_pieces(column, self.spaces):
            entry = self._entries(words)
            counts = self.counts[entry]
            ends = np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(self.begins[entry] - (ends - counts), counts) + np.arange(total)]
            yield words.first, ids, np.concatenate(([0], ends))[words.bounds]

    def _entries(self, words: Words) -> np.ndarray:
        """The entry of each piece, after encoding those that are new."""
        if self.pieces > _MOST_PIECES:
            self._forget()
        hashes = words.hashes(self.lower)
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        entry = self.entries[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            names, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            place = np.searchsorted(self.hashes, names)
            own = np.full(len(names), -1, np.int32)
            inside = np.flatnonzero(place < len(self.hashes))
            seen = inside[self.hashes[place[inside]] == names[inside]]
            own[seen] = self.owners[place[seen]]
            unseen = np.flatnonzero(own < 0)
            if len(unseen):
                text, at = words.data.tobytes(), new[first[unseen]]
                ids = self._encode([text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
                own[unseen] = self.pieces + np.arange(len(ids))
                self.hashes = np.insert(self.hashes, place[unseen], names[unseen])
                self.owners = np.insert(self.owners, place[unseen], own[unseen])
                self._add([len(x) for x in ids], np.array([i for x in ids for i in x], np.int32))
            entry[new] = own[which]
            taken = (names >> np.uint64(44)).astype(np.int64)
            self.keys[taken], self.entries[taken] = names, own
        return entry

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of new pieces. ASCII letters, with a space before them or not, need no splitting and
        no normalizing but for their case, so they go straight to the tokenizer's model."""
        ids: list = [None] * len(pieces)
        model, rest = self.tokenizer.model, []
        for i, piece in enumerate(pieces):
            spaced = self.spaces and piece[:1] == b" "
            if (piece[1:] if spaced else piece).isalpha():
                text = (piece.lower() if self.lower else piece).decode()
                ids[i] = [t.id for t in model.tokenize("\u0120" + text[1:] if spaced else text)]
            else:
                rest.append(i)
        found = self.tokenizer.encode_batch_fast([pieces[i].decode() for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, found, strict=True):
            ids[i] = encoding.ids
        return ids

    def _add(self, counts: list[int], ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.pieces + len(counts) > len(self.begins):
            self.begins, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begins, self.counts))
        self.ids[self.used : self.used + len(ids)] = ids
        span = slice(self.pieces, self.pieces + len(counts))
        self.counts[span] = counts
        self.begins[span] = self.used + np.cumsum([0, *counts])[:-1]
        self.used += len(ids)
        self.pieces += len(counts)


_encoders: dict[tuple, PieceEncoder] = {}


def task_encoder(tokenizer_json: str, spaces: bool, lower: bool) -> PieceEncoder:
    """This Python worker's encoder; tasks that follow each other in a worker share its table."""
    key = (hash(tokenizer_json), spaces, lower)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json, spaces, lower)
    return _encoders[key]
