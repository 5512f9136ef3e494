"""Ranked lexical search: the best documents for each of a set of items, over all documents.

A document's score for an item is the sum over the item's terms of the term's weight, which falls with
the number of documents that hold it, times an impact that grows with its occurrences in the document
and shrinks with the document's length. Scores are whole numbers and exact.

Documents are reduced to their impacts on the items' terms and searched in segments of bounded size.
In a segment, the posting list of each term is cut into blocks of documents with similar impacts. A
block's summary holds the largest impact on every term, so an item's score against the summary bounds
its score in the whole block. A block is skipped only when this bound is below the score that the
item's last wanted rank has already reached. A posting list is left out for an item when the best its
terms could add up to, along with other lists left out, stays below that score. A first search over a
sample of documents sets these scores; the search itself then covers every document.

Terms are runs of letters, digits and characters outside ASCII, with A-Z lower-cased. Documents and
items without terms (null or empty texts) match nothing. Repeated documents rank one by one; equal
scores are in ascending order of id, null ids last. Repeated items give one ranking, and items that
share an id but not a text are ranked apart. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.llm.texts import staged
from medbuy.llm.words import LOWER, byte_hashes, row_slices, text_bytes

ITEM_BYTES = 1 << 17  # text of the items that are searched for together
SEGMENT_CELLS = 1 << 22  # documents times terms of a segment
SAMPLE_SHARE = 1 / 32
_NO_ID = np.iinfo(np.int64).max  # sorts null ids last
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def column_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, bounds) per slice: row first + r has the terms hashes[bounds[r]:bounds[r + 1]]."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        own, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = _TERM[own]
        cut = np.ones(len(own) + 1, bool)
        cut[1:-1] = inside[1:] != inside[:-1]
        cut[at] = True
        starts, ends = np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1
        yield first, byte_hashes(LOWER[own], starts, ends), np.searchsorted(starts, at)


def term_counts(docs: DataFrame, terms: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_terms, terms, counts): each document's length, and its occurrences of the given terms (sorted hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in column_terms(batch.column(1)):
                rows = len(bounds) - 1
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                row = np.repeat(np.arange(rows), np.diff(bounds))
                cells, counts = np.unique(row[known] * len(terms) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(rows + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(ends, pa.array((cells % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], names=["doc_id", "n_terms", "terms", "counts"])

    chosen = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return chosen.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """Impact of a term by its occurrences in a document and the document's length against the mean."""
    return 10**9 * counts // (1000 * counts + 12 * (75 + 25 * lengths * n_docs // all_terms))


def similar_blocks(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which similar ones are next to each other, and where each block starts.

    About the square root of the number of rows serve as centres; each row joins the centre with the
    smallest angle to it.
    """
    centres = vectors[:: max(1, math.isqrt(len(vectors)))]
    block = np.argmax(vectors @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T, axis=1)
    order = np.argsort(block, kind="stable")
    return order, np.flatnonzero(np.diff(block[order], prepend=-1))


def search_segment(matrix: np.ndarray, weights: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, row, score) of every row of `matrix` (documents x terms) that scores `least[item]` or more.

    `weights` is terms x items. All values are whole numbers below 2**53 even when added up, so floating
    point is exact.
    """
    spread = np.argsort(-np.count_nonzero(matrix, axis=0), kind="stable")  # long posting lists are left out first
    reach = np.empty_like(weights)
    reach[spread] = np.cumsum(weights[spread] * matrix.max(0)[spread, None], axis=0)
    needed = (weights > 0) & (reach >= least)
    cells, scores = [np.zeros(0, int)], [np.zeros(0)]
    for term in np.flatnonzero(needed.any(1)):
        posting, wanted = np.flatnonzero(matrix[:, term]), np.flatnonzero(needed[term])
        if not len(posting):
            continue
        own = np.flatnonzero(weights[:, wanted].any(1))
        vectors, factors = matrix[np.ix_(posting, own)], weights[np.ix_(own, wanted)]
        order, starts = similar_blocks(vectors)
        summaries = np.maximum.reduceat(vectors[order], starts, axis=0)
        kept = summaries @ factors >= least[wanted]
        kept = np.repeat(kept, np.diff(np.append(starts, len(order))), axis=0)
        order, kept = order[kept.any(1)], kept[kept.any(1)]
        found = vectors[order] @ factors
        row, item = np.nonzero(kept & (found >= least[wanted]))
        cells.append(wanted[item] * len(matrix) + posting[order[row]])
        scores.append(found[row, item])
    cell, first = np.unique(np.concatenate(cells), return_index=True)  # several terms may lead to one document
    return cell // len(matrix), cell % len(matrix), np.concatenate(scores)[first]


def reached(matrix: np.ndarray, weights: np.ndarray, best: int) -> np.ndarray:
    """For each item, a score that `best` of the first rows reach."""
    scores = matrix[: 8 * best] @ weights
    return np.sort(scores, axis=0)[-best] if len(scores) >= best else np.zeros(weights.shape[1])


def _search(vectors: DataFrame, weights: np.ndarray, least: np.ndarray, best: int, n_docs: int, all_terms: int) -> DataFrame:
    """(item, doc_id, score): at most `best` documents per item and task, those that may be among the best of all."""
    most_rows = max(1, SEGMENT_CELLS // len(weights))

    def segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, batch.num_rows, most_rows):
            part = batch.slice(first, most_rows)
            sizes = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
            counts, lengths = part["counts"].flatten().to_numpy().astype(np.int64), np.repeat(part["n_terms"].to_numpy(), sizes)
            matrix = np.zeros((part.num_rows, len(weights)))
            matrix[np.repeat(np.arange(part.num_rows), sizes), part["terms"].flatten().to_numpy()] = impacts(counts, lengths, n_docs, all_terms)
            ids = part["doc_id"]
            yield ids.fill_null(_NO_ID).to_numpy(), matrix

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = least.copy()
        item, ids, score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            for own_ids, matrix in segments(batch):
                bound = np.maximum(bound, reached(matrix, weights, best))
                own_item, row, own_score = search_segment(matrix, weights, bound)
                item, ids, score = np.concatenate([item, own_item]), np.concatenate([ids, own_ids[row]]), np.concatenate([score, own_score])
                order = np.lexsort((ids, -score, item))
                item, ids, score = item[order], ids[order], score[order]
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                last = rank == best - 1
                bound[item[last]] = np.maximum(bound[item[last]], score[last])
                item, ids, score = (x[rank < best] for x in (item, ids, score))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == _NO_ID), pa.array(score.astype(np.int64))], names=["item", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "item long, doc_id long, score long")


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _best_for(docs: DataFrame, items: pa.Table, best: int, id_column: str, text_column: str) -> DataFrame:
    """The ranking for items that fit into one search."""
    texts = items["text"].combine_chunks()
    own = [hashes[a:b] for _, hashes, bounds in column_terms(texts) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    vectors = staged(term_counts(docs, terms, id_column, text_column), "term-counts")
    size = vectors.where("n_terms > 0").agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("all_terms")).first()
    held = np.zeros(len(terms), np.int64)
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row per term of the items
    held[holders["term"].to_numpy()] = holders["count"].to_numpy()
    worth = [math.floor(1000 * math.log((2 * size.n_docs + 2) / (2 * n + 1))) for n in held.tolist()]
    weights = np.zeros((len(terms), len(own)))
    for i, hashes in enumerate(own):
        np.add.at(weights[:, i], np.searchsorted(terms, hashes), 1)
    weights *= np.array(worth, float)[:, None]
    least = np.ones(len(own))  # a score of 0 is no match
    sample = _ranked(_search(vectors.sample(SAMPLE_SHARE, seed=1), weights, least, best, size.n_docs, size.all_terms), best)
    reached = sample.where(F.col("rank") == best).select("item", "score").toArrow()  # at most a row per item
    least[reached["item"].to_numpy()] = reached["score"].to_numpy()
    found = _ranked(_search(vectors, weights, least, best, size.n_docs, size.all_terms), best)
    names = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(range(len(own)), pa.int64()), "item_id": items["item_id"]}))
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, best: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the `best` highest-scoring documents of each item, fewer if fewer match.

    Items are searched for in groups of about `ITEM_BYTES` of text, each in one pass over the documents.
    """
    wanted = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).cast("string").alias("text")).distinct()
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = 1 + size // ITEM_BYTES
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    parts = [_best_for(docs, wanted.where(group == g).toArrow(), best, id_column, text_column) for g in range(groups)]
    return reduce(DataFrame.unionByName, parts)
