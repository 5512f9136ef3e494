"""Invented texts that tests share."""

from __future__ import annotations

import random

# Made up for tests: nulls, blanks, ties, repeated rows and ids, symbols, characters outside the BMP.
ODD_TEXTS = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one two three four five six"), (5, "one two three four five six"),
             (5, "another text under the same id as before"), (None, "one two three four five six"), (None, "a row without an id"),
             (6, "ONE two  three four"), (7, "é́ 🙂🙂 \x0b\x0c \r\n 東京 naïve don't 3.14 <|endoftext|>"), (8, "word " * 30000), (9, "x" * 70000)]


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_documents(spark):
    """The odd texts, among further columns whose names operators might use themselves."""
    rows = [(i, t, "x", 1, "k") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, digest int, key string")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
