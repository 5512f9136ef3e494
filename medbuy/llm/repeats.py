"""Removal of word passages that an earlier document, or the same one, already holds.

A window is 20 consecutive words. A word goes if any window over it also starts earlier: in a
document with a smaller id, or earlier in the same one. Windows are judged on the input.

1. Anchors: every document is cut into blocks of 10 words, and the blocks are indexed by hash. Every
   run of 10 words of every document is looked up in the index; blocks that a run elsewhere equals
   are hits. A window always holds one whole block, and where the window is repeated, so is the block.
2. Extension: only windows over a hit can be repeated. These are compared on all their 20 words, and
   the place where each sequence starts first is found. Neighbouring repeated windows join to the
   longest exact repeats.

Hashes travel packed, one row per bucket and half megabyte of text. What that much text settles by
itself isn't compared again: of equal runs in it, one goes to the bucket of their hash for all of them,
and the others are dealt out by their text. So a passage that very many documents share doesn't fill
the bucket of its hash, and its places spread over all tasks. A null text has no words. A null id counts as
the largest. Rows that share id and text are treated alike, and neither is earlier than the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.llm.words import Words, column_words, run_hashes, run_starts

WINDOW, BLOCK = 20, 10
GROUP_WORDS = 4_000_000  # most words whose hashes one group holds, on average
LAST = 2**63 - 1
PACKED = "bucket int, ids array<long>, keys array<long>, bases array<int>, counts array<int>, places binary, low binary, high binary"
FOUND = "part long, keys array<long>, counts array<int>, places array<int>"
_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
PACKED_SCHEMA = pa.schema(list(zip([c.split()[0] for c in PACKED.split(", ")], [pa.int32(), _LONGS, _LONGS, _INTS, _INTS, pa.binary(), pa.binary(), pa.binary()], strict=True)))


def _settled_blocks(hashes: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One run for each hash, and the blocks that equal another of these runs."""
    order = np.argsort(hashes, kind="stable")
    edges = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = np.repeat(np.diff(np.append(edges, len(hashes))) > 1, np.diff(np.append(edges, len(hashes))))
    return np.sort(order[edges]), np.flatnonzero(repeated & (place % BLOCK == 0))


def _settled_windows(hashes: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first window for each hash (rows that share id and text have several), and the later ones."""
    order = np.lexsort((place, ids, hashes))
    later = np.zeros(len(hashes), bool)
    later[order] = _after_first(hashes[order], ids[order], place[order])
    return np.flatnonzero(~later), np.flatnonzero(later)


def _after_first(hashes: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the sorted windows start later than the first with their hash."""
    first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1]), np.arange(len(hashes)), 0)) if len(hashes) else np.zeros(0, int)
    return (ids != ids[first]) | (place != place[first])


def _pack(words: Words, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, length: int, buckets: int, high_type: type,
          settle: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row per bucket with the hashes of the runs at `starts`, and the place of each in its text.

    `settle` returns the runs to compare with others and those that are found already. The latter go to
    buckets from `buckets` on, by their text.

    Two bytes of a hash go to `low` and two or six to `high`. With four bytes in all, about one block
    in a thousand equals another of a full group by chance, which only costs a comparison. Places are kept as two bytes within
    stretches of 65,536 words.
    """
    hashes = run_hashes(words.hashes(), starts, length)
    row = words.row[starts]
    place = starts - words.bounds[row]
    compared, known = settle(hashes, ids[words.first + row], place)
    bucket = np.concatenate([((hashes[compared] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), buckets + keys[words.first + row[known]] % buckets])
    order = np.argsort(bucket.astype(np.uint16 if 2 * buckets < 65536 else np.int64), kind="stable")
    chosen = np.concatenate([compared, known])[order]
    bucket, row, place, hashes = bucket[order], row[chosen], place[chosen], hashes[chosen]
    base = place >> 16
    run = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0) | (np.diff(base, prepend=-1) != 0))
    present = np.unique(bucket)
    edges, run_edges = np.append(np.searchsorted(bucket, present), len(bucket)), np.append(np.searchsorted(bucket[run], present), len(run))
    listed = lambda v, kind: pa.ListArray.from_arrays(pa.array(run_edges, pa.int32()), pa.array(v, kind))
    owner = words.first + row[run]
    high = hashes >> np.uint64(16)
    columns = [pa.array(present, pa.int32()), listed(ids[owner], pa.int64()), listed(keys[owner], pa.int64()), listed(base[run], pa.int32()),
               listed(np.diff(np.append(run, len(bucket))), pa.int32()), _binary(place.astype(np.uint16), edges), _binary(hashes.astype(np.uint16), edges),
               _binary(high.astype(np.uint16) if high_type is np.uint16 else high.view(np.uint8).reshape(-1, 8)[:, :6], edges)]
    return pa.RecordBatch.from_arrays(columns, schema=PACKED_SCHEMA)


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Consecutive values as one binary cell per stretch between edges."""
    values = np.ascontiguousarray(values)
    size = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * size).astype(np.int32)), pa.py_buffer(values)])


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(id, key, place, hash) of every entry of one bucket."""
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    flat = lambda name: pa.concat_arrays(rows[name].chunks).flatten().to_numpy()
    counts, low, high = flat("counts"), joined("low", np.uint16), joined("high", np.uint8)
    place = joined("places", np.uint16).astype(np.int64) + (np.repeat(flat("bases").astype(np.int64), counts) << 16)
    whole = np.zeros((len(low), 8), np.uint8)
    whole[:, :2] = low.view(np.uint8).reshape(-1, 2)
    high = high.reshape(len(low), -1)
    whole[:, 2 : 2 + high.shape[1]] = high
    return np.repeat(flat("ids"), counts), np.repeat(flat("keys"), counts), place, whole.view(np.uint64).ravel()


def _places(key: np.ndarray, place: np.ndarray, parts: int) -> pa.Table:
    """Places by text; one row for each part of the texts."""
    part = key % parts
    order = np.lexsort((key, part))
    part, key, place = part[order], key[order], place[order]
    text = np.flatnonzero(np.diff(key, prepend=key[:1] - 1) != 0)
    present = np.unique(part)
    listed = lambda v, at, kind: pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(at, present), len(v)), pa.int32()), pa.array(v, kind))
    return pa.table({"part": pa.array(present, pa.int64()), "keys": listed(key[text], part[text], pa.int64()),
                     "counts": listed(np.diff(np.append(text, len(key))), part[text], pa.int32()), "places": listed(place, part, pa.int32())})


def _places_by_row(keys: np.ndarray, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places found in the text of each key: row r has places[edges[r]:edges[r + 1]]."""
    flat = lambda name: np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in found[name].chunks if len(c))])
    owner = np.repeat(flat("keys"), flat("counts"))
    order = np.argsort(owner, kind="stable")
    owner, places = owner[order], flat("places")[order]
    low = np.searchsorted(owner, keys)
    counts = np.searchsorted(owner, keys, "right") - low
    edges = np.concatenate(([0], np.cumsum(counts)))
    return edges, places[np.repeat(low - edges[:-1], counts) + np.arange(edges[-1])]


def _anchored(rows: pa.Table, parts: int, buckets: int) -> pa.Table:
    """Places of the indexed blocks that equal a run somewhere else."""
    _, key, place, hashes = _unpack(rows)
    if rows["bucket"][0].as_py() < buckets:
        probes, indexed = np.sort(hashes), np.flatnonzero(place % BLOCK == 0)
        blocks = hashes[indexed]
        hit = indexed[np.searchsorted(probes, blocks, "right") - np.searchsorted(probes, blocks) > 1]
        key, place = key[hit], place[hit]
    return _places(key, place, parts)


def _later(rows: pa.Table, parts: int, buckets: int) -> pa.Table:
    """Places of the windows whose words start earlier elsewhere."""
    ids, key, place, hashes = _unpack(rows)
    if rows["bucket"][0].as_py() < buckets:
        order = np.lexsort((place, ids, hashes))
        later = order[_after_first(hashes[order], ids[order], place[order])]
        key, place = key[later], place[later]
    return _places(key, place, parts)


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie between any start and its end."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(ends, n), minlength=n + 1)
    return np.cumsum(change[:-1]) > 0


def repeated_windows(texts: DataFrame, buckets: int, parts: int) -> DataFrame:
    """The windows of `texts` (doc_id, key, part, text) that also start earlier, as rows of `FOUND`."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in column_words(batch.column(1)):
                starts = run_starts(words.bounds, BLOCK)
                if len(starts):
                    yield _pack(words, np.zeros_like(keys), keys, starts, BLOCK, buckets, np.uint16, _settled_blocks)

    def extend(own: pa.Table, found: pa.Table) -> pa.Table:
        ids, keys = own["doc_id"].to_numpy(), own["key"].to_numpy()
        edges, places = _places_by_row(keys, found)
        packed = []
        for words in column_words(own["text"]) if len(places) else ():
            span = edges[words.first : words.first + words.rows + 1]
            at = places[span[0] : span[-1]] + np.repeat(words.bounds[:-1], np.diff(span))
            near = _covered(np.maximum(at - (WINDOW - BLOCK), 0), at + 1, len(words.starts))
            starts = run_starts(words.bounds, WINDOW)
            starts = starts[near[starts]]
            if len(starts):
                packed.append(_pack(words, ids, keys, starts, WINDOW, buckets, np.uint64, _settled_windows))
        return pa.Table.from_batches(packed, PACKED_SCHEMA)

    hits = texts.select("key", "text").mapInArrow(probe, PACKED).groupBy("bucket").applyInArrow(lambda rows: _anchored(rows, parts, buckets), FOUND)
    windows = texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(extend, PACKED)
    return windows.groupBy("bucket").applyInArrow(lambda rows: _later(rows, parts, buckets), FOUND)


def word_count(texts: DataFrame) -> int:
    """Number of words in the `text` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(len(words.starts) for batch in batches for words in column_words(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64())], names=["n"])

    return texts.select("text").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row; `text` has the kept words, joined by one space.

    `buckets` is the number of groups that hashes are dealt into; texts are dealt into twice as many.
    Each group is held in memory by one task. By default the words are counted first, and there is one
    group per shuffle partition, or more if groups would exceed `GROUP_WORDS`.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    buckets = buckets or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-word_count(texts) // GROUP_WORDS))
    parts = 2 * buckets
    texts = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").select("doc_id", "key", F.pmod("key", F.lit(parts).cast("long")).alias("part"), "text")

    def remove(own: pa.Table, found: pa.Table) -> pa.Table:
        edges, places = _places_by_row(own["key"].to_numpy(), found)
        totals, removed, kept = [], [], []
        for i, text in enumerate(own["text"]):
            words = _split(text.as_py())
            starts = places[edges[i] : edges[i + 1]]
            gone = _covered(starts, starts + WINDOW, len(words))
            totals.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if removed[-1] else words))
        return pa.table({"doc_id": own["doc_id"], "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    found = repeated_windows(texts, buckets, parts)
    whole = texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
    return whole.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def _split(text: str) -> list[str]:
    """Words between ASCII white space; other white space belongs to words."""
    return [w.decode() for w in text.encode().split()]
