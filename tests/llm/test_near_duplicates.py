import random
import re

import pytest

from medbuy.llm import near_duplicates as module
from medbuy.llm.near_duplicates import near_duplicates
from tests.llm.texts import ODD_TEXTS, no_documents, odd_documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent):
    """doc_id -> smallest id reachable, from all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[find(x)] = find(y)
    groups = {}
    for x, (i, _) in enumerate(sets):
        groups.setdefault(find(x), []).append(i)
    least = {k: min((i for i in v if i is not None), default=None) for k, v in groups.items()}
    return sorted(((i, len(s), least[find(x)]) for x, (i, s) in enumerate(sets)), key=str)


def edited(rng, words, share):
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize(("percent", "block", "most"), [(80, 512, 32), (85, 8, 32), (80, 8, 0)])
def test_groups_match_all_pairs(spark, monkeypatch, percent, block, most):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "MOST_BLOCKS", most)
    rng = random.Random(5)
    rows = []
    for size in (6, 12, 40, 150, 600):
        for _ in range(4):
            base = prose(rng, size)
            rows += [base] + [edited(rng, base, share) for share in (0.005, 0.01, 0.02, 0.03, 0.04)]
    # A family whose members sit around the threshold, so that some links exist only between non-centres.
    base = prose(rng, 300)
    rows += [edited(rng, base, 0.012) for _ in range(60)]
    rng.shuffle(rows)
    rows = [(i, " ".join(w)) for i, w in enumerate(rows)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_unlinked_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 8)
    monkeypatch.setattr(module, "MOST_BLOCKS", 4)
    rng = random.Random(3)
    template = prose(rng, 150)
    pages = [(i, " ".join(template + prose(rng, 50))) for i in range(120)]
    docs = spark.createDataFrame(pages, "doc_id long, text string")
    sets = module.full_sets(docs).cache()
    members = sets.selectExpr("1L as key", "digest")  # all pages in one bucket, each a group of its own
    groups = sets.selectExpr("digest as node", "digest as component")
    assert module._block_pairs(members, groups, sets, 80).count() < len(pages)
    assert module._block_pairs(members, groups, sets, 40).count() > len(pages)  # at 40 % they are similar


def test_odd_rows(spark):
    got = near_duplicates(odd_documents(spark)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected(ODD_TEXTS, 80)
    assert near_duplicates(no_documents(spark)).count() == 0
