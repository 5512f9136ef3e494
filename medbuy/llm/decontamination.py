"""Benchmark decontamination: short test items that appear inside long documents.

An item is found in a document when the document holds a given share of the item's five-word
shingles. The search is built from SQL functions alone:

1. Items are partitioned by the number of their shingles, a factor of two to a partition. An item's
   sketch has k shingles, where k is one more than the number that the largest item of its partition
   may miss. A document that contains enough of an item therefore contains at least one member of its
   sketch, whatever the document's length. The sketch takes the shingles that the fewest items share,
   smallest hashes first, so a phrase common to many items doesn't make each of them a candidate.
2. Every shingle of every document is looked up in the sketches. This gives candidate pairs.
3. Candidates are confirmed by counting all shared shingles on the full sets.

Words are split at ASCII white space and lower-cased. A text with fewer than five words is a single
shingle; one without words contains nothing and is found nowhere. Rows of documents that share an id
are told apart by their text; repeated rows give one result, and so do repeated items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medbuy.llm.texts import staged
from medbuy.operators.joins import sized_broadcast

SIZE = 5


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each lower-cased word."""
    words = F.split(F.lower(F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "))), " +")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(text: Column) -> Column:
    """The hash of each run of five words; a shorter text has one run, and one without words none."""

    def runs(words: Column) -> Column:
        long = F.transform(F.sequence(F.lit(0), F.size(words) - SIZE), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SIZE)]))
        short = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= SIZE, long).otherwise(short)

    # As the argument of an outer lambda, the words are computed once per text and not once per run.
    return F.get(F.transform(F.array(word_hashes(text)), runs), F.lit(0))


def item_sketches(items: DataFrame, percent: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(item_id, shingle hashes, n_shingles, sketch) of each item that has words."""
    sets = staged(items.select(F.col(id_column).alias("item_id"), F.array_sort(F.array_distinct(shingle_hashes(F.col(text_column)))).alias("shingles"))
                  .where(F.size("shingles") > 0).distinct(), "item-shingles")
    single = sets.select("item_id", F.xxhash64("shingles").alias("set_key"), F.explode("shingles").alias("shingle"))
    holders = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    rarest = F.array_sort(F.collect_list(F.struct("holders", "shingle")))
    ranked = single.join(holders, "shingle").groupBy("item_id", "set_key").agg(F.transform(rarest, lambda s: s["shingle"]).alias("ranked"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    may_miss = F.floor(largest * (100 - percent) / 100).cast("int")
    return ranked.select("item_id", F.array_sort("ranked").alias("shingles"), F.size("ranked").alias("n_shingles"), "ranked").select(
        "item_id", "shingles", "n_shingles", F.slice("ranked", F.lit(1), may_miss + 1).alias("sketch"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) for every item found in a document."""
    sketches = staged(item_sketches(items, percent, item_column, item_text_column), "item-sketches")
    keys = sketches.select("item_id", "shingles", "n_shingles", F.explode("sketch").alias("shingle"))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    candidates = staged(
        texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(shingle_hashes(F.col("text"))).alias("shingle"))
        .join(sized_broadcast(keys.select("shingle").distinct()), "shingle").distinct()
        .join(keys, "shingle").select(F.col("doc_id").alias("found_in"), "text_key", "item_id", "shingles", "n_shingles").distinct(), "contained-candidates")
    # Candidates grow with the documents, so they are never broadcast.
    found = texts.join(candidates.select("found_in", "text_key").distinct().hint("merge"),
                       texts["doc_id"].eqNullSafe(F.col("found_in")) & (F.xxhash64("text") == F.col("text_key")), "left_semi")
    found = found.distinct().select("doc_id", F.xxhash64("text").alias("own_key"), shingle_hashes(F.col("text")).alias("own"))
    return (
        found.join(candidates, F.col("doc_id").eqNullSafe(F.col("found_in")) & (F.col("own_key") == F.col("text_key")))
        .withColumn("n_shared", F.size(F.array_intersect("shingles", "own"))).where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
        .groupBy("doc_id", "item_id", "n_shingles").agg(F.max("n_shared").alias("n_shared"))
        .select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
    )


def without_contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` in which no item is found, with all their columns."""
    found = contained_items(docs, items, percent).select(F.col("doc_id").alias("found_in")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_in"]), "left_anti")
