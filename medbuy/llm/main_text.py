"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of a page.

A leaf block is a stretch of text without a block element in it. Its marks are the elements around
it with the words of their classes and ids, the share of its text inside links, its length and its
ending. The field weighs the marks and the change from one block to the next; Viterbi picks the
likeliest sequence of main and other blocks. The main ones are joined by line feeds in page order.

Scripts, styles, comments and form controls have no text. White space within a block becomes one
space. A null or empty page, and one without main blocks, gives an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.llm.texts import Adam

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|xmp|iframe|noembed|noframes)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']+|\"[^\"]*\"|'[^']*')*+|[^<>]*)>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("noscript template select datalist button svg object canvas audio video map".split())
# Elements whose start ends an open one of the same kind, unless one of the named parents lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
PARENTS = frozenset("ul ol dl table menu".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")


def leaf_blocks(page: str) -> list[tuple[str, frozenset[str], tuple[str, ...]]]:
    """(text, marks of the elements around it, own marks) of every block of a page that has text."""
    blocks, text = [], []
    open_elements: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
    in_link, linked, at = False, 0, 0

    def end_block() -> None:
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            name, around, _ = open_elements[-1]
            blocks.append((whole, around, (f"in {name}", f"length {len(whole).bit_length()}", f"links {min(4, 4 * linked // len(whole))}", f"stop {whole[-1] in '.!?:;'}")))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not open_elements[-1][2]:
            piece = html.unescape(piece)
            text.append(piece)
            if in_link:
                linked += len(piece.strip())

    for token in TOKENS.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        closing, name = bool(token[2]), token[3].lower()
        if name in INLINE:
            if name == "a":
                in_link = not closing
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        if closing:
            place = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if place:
                del open_elements[place:]
        else:
            if open_elements[-1][0] == "p":
                open_elements.pop()
            for i in range(len(open_elements) - 1, 0, -1) if name in ENDS else ():
                if open_elements[i][0] in PARENTS:
                    break
                if open_elements[i][0] in ENDS[name]:
                    del open_elements[i:]
                    break
            if name not in EMPTY:
                words = {w for m in NAMES.finditer(token[4]) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())} if token[4] else ()
                _, around, hidden = open_elements[-1]
                open_elements.append((name, around | {f"<{name}>"} | {f".{w}" for w in words}, hidden or name in HIDDEN))
    add(page[at:])
    end_block()
    return blocks


@dataclass
class BlockField:
    """Weights of a field with two labels: `marks` favour main blocks, `steps[a, b]` label b after label a."""

    marks: dict[str, float]
    steps: np.ndarray
    known: dict[frozenset[str], float] = field(default_factory=dict)

    def block_score(self, around: frozenset[str], own: tuple[str, ...]) -> float:
        if around not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[around] = sum(self.marks.get(m, 0.0) for m in around)
        return self.known[around] + sum(self.marks.get(m, 0.0) for m in own)

    def main_blocks(self, blocks: list) -> list[bool]:
        """The likeliest labels, by Viterbi."""
        (stay_other, to_main), (to_other, stay_main) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, (_, around, own) in enumerate(blocks):
            score = self.block_score(around, own)
            if i == 0:
                main = score
                continue
            back.append((main + to_other > other + stay_other, main + stay_main > other + to_main))
            other, main = max(other + stay_other, main + to_other), score + max(other + to_main, main + stay_main)
        labels = [main > other] if blocks else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]

    def text(self, page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        return "\n".join(b[0] for b, main in zip(blocks, self.main_blocks(blocks), strict=True) if main)


def train(pages: list[tuple[str, set[str]]], epochs: int = 12, seed: int = 1) -> BlockField:
    """Fit the field to pages with the texts of their main blocks, by the likelihood of the true labels."""
    names: dict[str, int] = {}
    chains = []
    for page, main in pages:
        blocks = leaf_blocks(page)
        marks = [np.array([names.setdefault(m, len(names)) for m in (*sorted(around), *own)]) for _, around, own in blocks]
        chains.append((marks, np.array([text in main for text, _, _ in blocks], int)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    adam = Adam([weights, steps], 0.05)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(chains))
        for first in range(0, len(order), 10):
            slopes, step_slopes = 1e-3 * weights, 1e-3 * steps
            for marks, labels in (chains[i] for i in order[first : first + 10]):
                chance, pairs = _marginals(np.array([weights[m].sum() for m in marks]), steps)
                for m, error in zip(marks, chance - labels, strict=True):
                    slopes[m] += error / 10
                np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
                step_slopes += pairs / 10
            adam.update([slopes, step_slopes])
    return BlockField({name: float(weights[i]) for name, i in names.items()}, steps)


def _marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each block to be a main one, and the expected number of each step."""
    n, local, table = len(scores), np.zeros((len(scores), 2)), np.exp(steps)
    local[:, 1] = np.clip(scores, -30, 30)
    local = np.exp(local - local.max(axis=1, keepdims=True))
    ahead, after = np.ones((n, 2)), np.ones((n, 2))
    for i in range(n):
        ahead[i] = local[i] * (ahead[i - 1] @ table if i else 1)
        ahead[i] /= ahead[i].sum()
    for i in range(n - 2, -1, -1):
        after[i] = table @ (local[i + 1] * after[i + 1])
        after[i] /= after[i].sum()
    both = ahead * after
    pairs = ahead[:-1, :, None] * table * (local * after)[1:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def extract_main_text(pages: DataFrame, model: BlockField, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """`pages` with the main text in place of the html."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, text_column)]
    chosen, at = pages.select(*kept, F.col(html_column).cast("string").alias(text_column)), len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.text(page) for page in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts], names=batch.schema.names)

    return chosen.mapInArrow(run, chosen.schema)
