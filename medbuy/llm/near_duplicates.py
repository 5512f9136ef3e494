"""Near-duplicate documents by MinHash, banded buckets and star-shaped candidate links.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold; linked documents form groups. Documents with equal sets count as one set from the start.

1. Each set gets a one-permutation signature; documents that agree in a band share a bucket.
2. Within a bucket only the smallest set is compared with the others, so a bucket of n sets gives
   n - 1 pairs. Each pair is confirmed on the full sets.
3. Sets of one bucket that are still in different groups are compared with each other in blocks of
   bounded size, again on the full sets. Only links leave a block, so no link is lost to the stars.
   A bucket with very many groups is first divided by rare shingles: similar sets have one in common among the few
   rarest of each, so the unlinked pages of a template, alike only in what all of them hold, never meet.

Texts without words have no set and are alone. A null id counts as the largest, and rows that share
an id keep sets of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medbuy.llm.shingles import band_keys, set_digest, shingle_sets, signatures
from medbuy.llm.texts import map_texts, staged
from medbuy.llm.words import text_bytes
from medbuy.operators.graph import connected_components

BLOCK = 512
MOST_BLOCKS = 32  # beyond so many blocks outside its main group, copying sets to all blocks costs more than dividing a bucket
_COLUMNS_AT_ONCE = 8192


def band_rows(percent: int) -> int:
    """Signature values per band, so that fewer than one in ten thousand linked pairs shares no bucket."""
    return 8 if percent >= 85 else 6 if percent >= 80 else 4


def signed(docs: DataFrame, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, CRC-32 of the text, n_shingles, digest of the set, band keys) of every row.

    Digest and keys are null without words.
    """

    def compute(ids: pa.Array, texts: pa.Array) -> list:
        counts, digests, keys = [], [], []
        for _, hashes, bounds in shingle_sets(texts):
            sizes = np.diff(bounds)
            own = band_keys(signatures(hashes, bounds), rows)
            counts += sizes.tolist()
            digests += [set_digest(hashes[a:b]) if b > a else None for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            keys += [k if n else None for k, n in zip(own, sizes, strict=True)]
        data, at = text_bytes(texts)
        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return [ids, pa.array(sums, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]

    return map_texts(docs, id_column, text_column, "doc_id long, text_crc32 long, n_shingles long, digest binary, bands array<long>", compute)


def full_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(digest, shingles) of every text that has words."""

    def compute(ids: pa.Array, texts: pa.Array) -> list:
        parts = [(hashes[a:b]) for _, hashes, bounds in shingle_sets(texts) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        edges = np.cumsum([0, *map(len, parts)])
        values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
        return [ids, pa.array([set_digest(p) for p in parts], pa.binary()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))]

    return map_texts(docs, id_column, text_column, "doc_id long, digest binary, shingles array<long>", compute).where(F.size("shingles") > 0).drop("doc_id")


def similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether two sets of a and b members, `shared` of them common, reach the similarity."""
    return 100 * shared >= percent * (a + b - shared)


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_crc32, component), one row per row of `docs`.

    `component_id` is the smallest id of the document's group, and `kept` marks the document with it.
    `component` names the group by one of its sets, and is null without words.
    """
    rows = staged(signed(docs, band_rows(percent), id_column, text_column), "signatures")
    keys = rows.where("n_shingles > 0").select(F.explode("bands").alias("key"), "digest")
    shared = keys.groupBy("key").agg(F.min("digest").alias("center"), F.max("digest").alias("last")).where("center != last").drop("last")
    members = staged(keys.join(shared, "key").where("digest != center").distinct(), "bucket-members")

    stars = members.select("center", "digest").distinct()
    sets = staged(_sets_of(docs, rows, stars.select(F.explode(F.array("center", "digest")).alias("digest")).distinct(), id_column, text_column), "shingle-sets")
    sized = sets.withColumn("n", F.size("shingles"))
    links = staged(
        stars.join(sized, "digest")
        .join(sized.select(F.col("digest").alias("center"), F.col("shingles").alias("others"), F.col("n").alias("m")), "center")
        .where(similar(F.size(F.array_intersect("shingles", "others")), F.col("n"), F.col("m"), percent)).select("center", "digest"), "star-links")
    more = staged(_links_between_groups(members, connected_components(links), sets, percent), "more-links")
    groups = connected_components(links.union(more))

    ids = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")) \
        .join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    ids = staged(ids, "set-groups")
    first = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = ids.join(first, "component").select("digest", "component_id", "component")
    lowest = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(named, "digest", "left").select(
        "doc_id", "n_shingles", lowest.alias("component_id"), F.col("doc_id").eqNullSafe(lowest).alias("kept"), "text_crc32", "component")


def one_per_group(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` with the smallest id of each group, all their columns included.

    Of several such rows one stays. Texts without words all stay, but for repeated rows.
    """
    place = lambda doc_id, crc: F.struct(F.coalesce(doc_id, F.lit(2**63 - 1)).alias("id"), crc.alias("crc"))
    found = near_duplicates(docs, percent, id_column, text_column).select("component", place(F.col("doc_id"), F.col("text_crc32")).alias("place"))
    stay = found.where("component is not null").groupBy("component").agg(F.min("place").alias("place")).select("place") \
        .unionByName(found.where("component is null").select("place").distinct()).select("place.*")
    whole = docs.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row"),
                        place(F.col(id_column).cast("long"), F.crc32(F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary"))).alias("place"))
    own = whole.select("row", "place.*").join(stay, ["id", "crc"], "left_semi").dropDuplicates(["id", "crc"])
    return own.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def _sets_of(docs: DataFrame, rows: DataFrame, digests: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The full sets of the given digests, from the text of one document for each."""
    ids = rows.join(digests, "digest", "left_semi").groupBy("digest").agg(F.min("doc_id").alias("wanted")).select("wanted").distinct()
    own = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return full_sets(own.join(ids, own["doc_id"].eqNullSafe(ids["wanted"]), "left_semi")).dropDuplicates(["digest"])


def _mixed(placed: DataFrame) -> DataFrame:
    """(key, main, few, all) of the buckets in `placed` (key, digest, group) with several groups.

    `main` is the most frequent group; `few` and `all` count the blocks of the sets outside it and of all sets.
    """
    sizes = placed.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    return sizes.groupBy("key").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n")).where("main.n < n").select(
        "key", F.col("main.group").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("few"), F.ceil(F.col("n") / BLOCK).cast("int").alias("all"))


def _divided(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Buckets divided by rare shingles: two sets that reach the similarity still share a bucket.

    A set of n shingles that misses more than n - percent of n of them is not similar, so of any
    n - ceil(percent of n) + 1 shingles it shares at least one. These are its rarest ones.
    """
    single = placed.select("digest").distinct().join(sets, "digest").select("digest", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    ranked = single.join(holders, "shingle").groupBy("digest", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
    rarest = F.slice("ranked", F.lit(1), (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    shared = ranked.select("digest", F.explode(rarest).alias("rare")).where("rare.holders > 1")
    return placed.join(shared, "digest").select(F.xxhash64("key", "rare.shingle").alias("key"), "digest", "group")


def _cells(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """The sets outside a bucket's main group and all its sets, dealt into pairs of blocks."""
    placed = placed.join(mixed, "key")
    block = lambda n: F.pmod(F.crc32("digest"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return placed.where(F.col("group") != F.col("main")).select("key", "digest", "group", F.lit(True).alias("few_side"), block("few").alias("i"), each("all").alias("j")).unionByName(
        placed.select("key", "digest", "group", F.lit(False).alias("few_side"), each("few").alias("i"), block("all").alias("j")))


def _block_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of blocks to compare: of each bucket, or of its parts if they would be very many."""
    placed = members.join(groups.withColumnRenamed("node", "digest"), "digest", "left").select("key", "digest", F.coalesce("component", "digest").alias("group"))
    mixed = staged(_mixed(placed), "mixed-buckets")
    cells = _cells(placed, mixed.where(F.col("few") <= MOST_BLOCKS))
    wide = mixed.where(F.col("few") > MOST_BLOCKS).select("key")
    if wide.isEmpty():
        return cells
    parts = staged(_divided(placed.join(wide, "key", "left_semi"), sets, percent), "bucket-parts")
    return cells.unionByName(_cells(parts, _mixed(parts)))


def _links_between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a bucket but not a group."""
    cells = _block_pairs(members, groups, sets, percent).join(sets, "digest").select(F.struct("key", "i", "j").alias("cell"), "few_side", "digest", "group", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches):
            few = np.array(cell["few_side"].to_pylist())
            digests, owners = (np.array(cell[c].to_pylist(), object) for c in ("digest", "group"))
            a, b = np.flatnonzero(few), np.flatnonzero(~few)
            common, sizes = shared_counts(cell["shingles"].combine_chunks(), a, b)
            hit = (100 * common >= percent * (sizes[a][:, None] + sizes[b] - common)) & (owners[a][:, None] != owners[b])
            x, y = np.nonzero(hit)
            yield pa.RecordBatch.from_arrays([pa.array(digests[a[x]].tolist(), pa.binary()), pa.array(digests[b[y]].tolist(), pa.binary())], names=["center", "digest"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "center binary, digest binary").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with the same `cell`, across batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        cells = [tuple(c.values()) for c in batch.column("cell").to_pylist()]
        edges = [0, *(i for i in range(1, len(cells)) if cells[i] != cells[i - 1]), len(cells)]
        for first, end in zip(edges, edges[1:], strict=False):
            if end > first:
                if held and cells[first] != last:
                    yield pa.concat_tables(held)
                    held = []
                held.append(table.slice(first, end - first))
                last = cells[first]
    if held:
        yield pa.concat_tables(held)


def shared_counts(sets: pa.ListArray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many members each set of `a` shares with each set of `b`, and the size of every set."""
    sizes = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(sets)), sizes)
    names, code, often = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    code = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[code]  # a member of one set only is shared with none
    row, code = row[code >= 0], code[code >= 0]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    total = np.zeros((len(a), len(b)), np.int64)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, _COLUMNS_AT_ONCE):
        span = slice(*np.searchsorted(code, [first, first + _COLUMNS_AT_ONCE]))
        part = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
        part[row[span], code[span] - first] = 1
        total += (part[a] @ part[b].T).astype(np.int64)
    return total, sizes
