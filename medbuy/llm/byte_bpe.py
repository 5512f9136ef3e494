"""Byte-level BPE over Arrow batches, from a file of ranks, with exact decoding.

The `tokenizers` library works on characters, so every byte is mapped to a printable character of
its own. `tokenizer_from_ranks` turns a rank file into such a tokenizer; any two neighbouring tokens
whose join has a rank may merge, lowest rank first. Decoding maps ids back to bytes. A token may end
within a character; `decode_stream` holds such bytes back until the rest of the character arrives.

A null text counts as empty: no ids, and the hashes of nothing.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medbuy.llm.pieces import task_encoder
from medbuy.llm.texts import map_texts


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(lines: Iterable[str]) -> list[bytes]:
    """Token bytes by id, from lines of base64 text and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def tokenizer_from_ranks(tokens: list[bytes]) -> str:
    """The JSON form of a tokenizer that merges by rank and splits as byte-level models do."""
    names = byte_characters()
    text = ["".join(names[b] for b in token) for token in tokens]
    known = set(text)
    merges = [[t[:k], t[k:]] for t in text for k in range(1, len(t)) if t[:k] in known and t[k:] in known]
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True}
    model = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
             "fuse_unk": False, "byte_fallback": False, "ignore_merges": True, "vocab": {t: i for i, t in enumerate(text) if t}, "merges": merges}
    return json.dumps({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
                       "pre_tokenizer": level, "post_processor": None, "decoder": level, "model": model})


def token_offsets(tokens: list[bytes], ids: Iterable[int]) -> list[tuple[int, int]]:
    """Start and end character of each token; one that holds only a part of a character covers it all."""
    offsets, at = [], 0
    for i in ids:
        begins = sum(b & 0xC0 != 0x80 for b in tokens[i])
        inside = tokens[i][:1] != b"" and tokens[i][0] & 0xC0 == 0x80
        offsets.append((at - inside, at + begins))
        at += begins
    return offsets


def decode_stream(tokens: list[bytes], ids: Iterable[int]) -> Iterator[str]:
    """The text of each id as it becomes complete; bytes that never form a character become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for i in ids:
        yield decoder.decode(tokens[i])
    yield decoder.decode(b"", final=True)


def encode_texts(docs: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) of every whole text."""
    tokenizer = tokenizer_from_ranks(tokens)

    def compute(doc_ids: pa.Array, texts: pa.Array) -> list:
        parts, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, ids, bounds in task_encoder(tokenizer, True, False).encode(texts):
            parts.append(ids)
            sizes.append(np.diff(bounds))
        return [doc_ids, pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(parts), pa.int32()))]

    return map_texts(docs, id_column, text_column, "doc_id long, ids array<int>", compute)


def round_trip_digests(docs: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    Ids and decoded bytes are hashed where they are made, so only short rows leave the task.
    """
    tokenizer = tokenizer_from_ranks(tokens)
    digits = [str(i) for i in range(len(tokens))]

    def compute(doc_ids: pa.Array, texts: pa.Array) -> list:
        counts, id_hashes, text_hashes = [], [], []
        for _, ids, bounds in task_encoder(tokenizer, True, False).encode(texts):
            own, edges = ids.tolist(), bounds.tolist()
            for a, b in zip(edges, edges[1:], strict=False):
                one = own[a:b]
                counts.append(b - a)
                id_hashes.append(hashlib.sha256(" ".join([digits[i] for i in one]).encode()).hexdigest())
                text_hashes.append(hashlib.sha256(b"".join([tokens[i] for i in one])).hexdigest())
        return [doc_ids, pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())]

    return map_texts(docs, id_column, text_column, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
