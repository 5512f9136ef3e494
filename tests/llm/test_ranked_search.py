import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from medbuy.llm import ranked_search
from tests.llm.texts import no_documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NO_ITEMS = "item_id long, text string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, best):
    """Every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counted]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for (i, c), n in zip(counted, lengths, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * n_docs // total)))
                        for t in terms(text) if c[t])
            scores += [(-score, i is None, i or 0)] if score else []
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:best], 1)]
    return out


def ranking(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("cells", [1 << 22, 1 << 12])
def test_equals_scoring_every_document(spark, small_dir, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "SEGMENT_CELLS", cells)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").repartition(3)
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    got = ranking(ranked_search.best_documents(docs, items))
    assert got == sorted(expected(map(tuple, docs.collect()), map(tuple, items.collect()), 20), key=str)


def test_items_in_several_groups_over_many_copies(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 200)
    rng = random.Random(4)
    texts = [" ".join(prose(rng, rng.randrange(1, 80), 60)) for _ in range(300)]
    docs = [*enumerate(texts), *((1000 + i, texts[7]) for i in range(200))]
    items = [(i, " ".join(prose(rng, 12, 70))) for i in range(12)]
    got = ranking(ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, NO_ITEMS), best=5))
    assert got == sorted(expected(docs, items, 5), key=str)


def test_odd_rows(spark):
    # Made up for the test: repeated, empty and null items, and terms of other scripts.
    items = [(1, "one two TWO three"), (1, "one two TWO three"), (2, None), (3, "... !"), (None, "東京 naïve 3.14 word"), (5, "absent")]
    docs = odd_documents(spark)
    got = ranking(ranked_search.best_documents(docs, spark.createDataFrame(items, NO_ITEMS)))
    assert got == sorted(expected([(r.doc_id, r.text) for r in docs.collect()], [items[0], *items[2:]], 20), key=str)
    assert ranked_search.best_documents(no_documents(spark), spark.createDataFrame(items, NO_ITEMS)).count() == 0
    assert ranked_search.best_documents(docs, spark.createDataFrame([], NO_ITEMS)).count() == 0


def test_block_bounds_skip_nothing_that_scores_enough():
    rng = np.random.default_rng(2)
    matrix = np.floor(rng.random((400, 30)) * 1e6) * (rng.random((400, 30)) < 0.2)
    weights = np.floor(rng.random((30, 8)) * 5000) * (rng.random((30, 8)) < 0.4)
    scores = matrix @ weights
    least = np.sort(scores, axis=0)[-20]
    items, rows, found = ranked_search.search_segment(matrix, weights, least)
    assert {(i, r): s for i, r, s in zip(items, rows, found, strict=True)} == {(i, r): scores[r, i] for r, i in np.argwhere(scores >= least)}
