import random
import re

from pyspark.sql import functions as F

from medbuy.llm.decontamination import contained_items, item_sketches, shingle_hashes, without_contained_items
from tests.llm.texts import no_documents, odd_documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs, items, percent=80):
    found = set()
    for i, text in docs:
        own = shingles(text)
        for item, other in items:
            wanted = shingles(other)
            if wanted and 100 * len(wanted & own) >= percent * len(wanted):
                found.add((i, item, len(wanted & own), len(wanted)))
    return sorted(found, key=str)


def test_same_as_all_pairs(spark):
    rng = random.Random(2)
    items = [(i, " ".join(prose(rng, n))) for i, n in enumerate([1, 3, 5, 6, 9, 12, 17, 20, 33, 60, 90, 130] * 3)]
    docs = []
    for i in range(150):
        words = prose(rng, rng.choice([10, 100, 2000]))
        passage = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            passage[rng.randrange(len(passage))] = "changed"
        passage = passage[: len(passage) - rng.choice([0, 0, 3])]
        at = rng.randrange(len(words))
        docs.append((i, " ".join(words[:at] + [w.upper() for w in passage] + words[at:])))
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in got), key=str) == expected(docs, items)


def test_items_with_one_opening_give_few_candidates(spark):
    rng = random.Random(8)
    opening = " ".join(prose(rng, 8))
    items = spark.createDataFrame([(i, f"{opening} {' '.join(prose(rng, 12))}") for i in range(100)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{opening} {' '.join(prose(rng, 30))}") for i in range(100)], "doc_id long, text string")
    sketches = item_sketches(items, 80).select("item_id", F.explode("sketch").alias("shingle"))
    assert docs.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("shingle")).join(sketches, "shingle").count() < 20
    assert contained_items(docs, items).count() == 0
    assert contained_items(docs.union(items.limit(1)), items).count() == 1


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, None), (2, " "), (3, "one two three four five"), (3, "one two three four five"), (None, "a row without an id")], "item_id long, text string")
    got = contained_items(odd_documents(spark), items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 3), (None, 3), (None, None)], key=str)
    left = without_contained_items(odd_documents(spark), items)
    assert left.columns == odd_documents(spark).columns and {r.doc_id for r in left.collect()} == {1, 2, 3, 4, 6, 7, 8, 9}
    assert contained_items(no_documents(spark), items).count() == 0
    assert contained_items(odd_documents(spark), items.limit(0)).count() == 0
