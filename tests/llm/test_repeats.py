import random
import re

import numpy as np
import pyarrow as pa
import pytest

from medbuy.llm import repeats
from medbuy.llm.repeats import WINDOW, without_repeats
from medbuy.llm.words import column_words, run_starts
from tests.llm.texts import ODD_TEXTS, no_documents, odd_documents, prose


def expected(rows):
    """The same result from a dictionary of all windows."""
    order = lambda i: (i is None, i or 0)
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for p in range(len(words) - WINDOW + 1):
            window = tuple(words[p : p + WINDOW])
            first[window] = min(first.get(window, (order(i), p)), (order(i), p))
    out = []
    for i, words in texts:
        gone = set()
        for p in range(len(words) - WINDOW + 1):
            if first[tuple(words[p : p + WINDOW])] < (order(i), p):
                gone.update(range(p, p + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("buckets", [1, 7])
def test_same_as_all_windows(spark, buckets):
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (19, 20, 21, 29, 30, 64, 150)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            words += prose(rng, rng.randrange(40))
            passage = rng.choice(passages)
            cut = rng.randrange(12)
            words += passage[cut:] if rng.random() < 0.3 else passage
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, rows[7][1]), (201, rows[7][1]), (202, "same words " * 50)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), buckets=buckets).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_groups_follow_the_number_of_words(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, 500))) for i in range(20)]
    rows.append((20, rows[3][1]))
    used = []
    find = repeats.repeated_windows
    monkeypatch.setattr(repeats, "GROUP_WORDS", 1000)
    monkeypatch.setattr(repeats, "repeated_windows", lambda texts, buckets, parts: used.append(buckets) or find(texts, buckets, parts))
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert used == [11]
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_odd_rows(spark):
    got = without_repeats(odd_documents(spark)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(ODD_TEXTS)
    assert without_repeats(no_documents(spark)).count() == 0


def test_frequent_passage_spreads_over_groups():
    rng = random.Random(11)
    passage = prose(rng, 60)
    texts = pa.array([" ".join(prose(rng, 10) + passage + prose(rng, 10)) for _ in range(1000)])
    keys = np.arange(1000) * 7919
    for length, settle in ((repeats.BLOCK, repeats._settled_blocks), (repeats.WINDOW, repeats._settled_windows)):
        sizes = {}
        for words in column_words(texts):
            rows = repeats._pack(words, keys, keys, run_starts(words.bounds, length), length, 50, np.uint64, settle)
            for bucket, counts in zip(rows["bucket"].to_pylist(), rows["counts"].to_pylist(), strict=True):
                sizes[bucket] = sizes.get(bucket, 0) + sum(counts)
        assert max(sizes.values()) < 3 * sum(sizes.values()) / len(sizes)
