"""Exact text deduplication against a persistent index of digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A new batch is reduced to
one row per distinct text before it meets the index, so a text with very many copies is one row; a
sort-merge anti-join then finds the texts the index has not seen, and these are appended. The number
of buckets is kept next to the entries, so any later session opens the index as it was made.

Entries carry the name of the batch that brought them. A batch that runs again under its name, because
the job stopped before its result was saved, meets only what other batches brought: it gives the same
result again, and adds only entries that are still missing.

Texts are equal when they are identical after deleting ASCII white space. Of equal texts in a batch
the longest original stays, then the one with the smallest id (a null id counts as the largest). A
null text counts as empty. Rows that share an id and a text are copies of each other like any others.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.llm.texts import staged
from medbuy.storage import append_entries, read_entries

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text without white space, in UTF-8."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _rank(text: Column, doc_id: Column) -> Column:
    """Smallest for the text that stays among equal ones."""
    return F.struct((-F.char_length(F.coalesce(text, F.lit("")))).alias("shortness"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


class DigestIndex:
    """An index at `path`, which must be on storage that all executors share."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Open the index, or make one with `buckets` buckets (the session's shuffle partitions if not given)."""
        self.spark, self.table = spark, f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        layout = f"{path.rstrip('/')}/layout"
        if not read_entries(spark, layout, "buckets int").head(1):
            append_entries(spark.range(1).select(F.lit(buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))).alias("buckets")), layout)
        self.buckets = read_entries(spark, layout, "buckets int").agg(F.min("buckets")).first()[0]
        location = f"{path.rstrip('/')}/entries".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def entries(self) -> DataFrame:
        """(text_sha256, keep_id, batch) of every text seen so far."""
        return self.spark.table(self.table)

    def _seen_before(self, batch: str) -> DataFrame:
        return self.entries().where(F.col("batch") != batch).select("text_sha256", "keep_id").hint("merge")

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
        """Append the new texts of a batch, and say for each of its rows which document stays.

        Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per row of `docs`.
        `group_size` counts the equal texts of this batch. A text that an earlier batch brought
        keeps that batch's document, so its rows here are not kept. Name the `batch` to be able to
        run it again.
        """
        batch = batch or uuid.uuid4().hex
        text, doc_id = F.col(text_column).cast("string"), F.col(id_column).cast("long")
        rows = staged(docs.select(doc_id.alias("doc_id"), text_digest(text).alias("text_sha256"), _rank(text, doc_id).alias("rank")), "digests")
        distinct = staged(
            rows.groupBy("text_sha256").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size"))
            .select("text_sha256", F.col("first.doc_id").alias("first_id"), "group_size"), "distinct-digests")
        new = staged(distinct.join(self._seen_before(batch), "text_sha256", "left_anti"), "new-digests")
        decided = staged(
            new.select("text_sha256", F.col("first_id").alias("keep_id"), "group_size", F.lit(True).alias("new"))
            .unionByName(distinct.join(self._seen_before(batch), "text_sha256").select("text_sha256", "keep_id", "group_size", F.lit(False).alias("new"))),
            "decisions")
        self._append(new.select("text_sha256", F.col("first_id").alias("keep_id")), batch)
        return rows.join(decided, "text_sha256").select(
            "doc_id", "keep_id", "group_size", (F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")

    def new_rows(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
        """Append the new texts of a batch, and return its rows that bring them, one per text.

        All columns come back as they are. Of rows that share both text and id, one stays. Name the
        `batch` to be able to run it again.
        """
        batch = batch or uuid.uuid4().hex
        text, doc_id = F.col(text_column).cast("string"), F.col(id_column).cast("long")
        whole = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
        best = docs.select(text_digest(text).alias("text_sha256"), _rank(text, doc_id).alias("rank"), whole.alias("row")) \
            .groupBy("text_sha256").agg(F.min_by("row", "rank").alias("row"), F.min("rank").alias("first"))
        fresh = staged(best.join(self._seen_before(batch), "text_sha256", "left_anti"), "new-texts")
        self._append(fresh.select("text_sha256", F.col("first.doc_id").alias("keep_id")), batch)
        return fresh.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])

    def _append(self, entries: DataFrame, batch: str) -> None:
        """Add the batch's entries that are not there yet, one file per bucket; the table's own layout sorts them."""
        there = self.entries().where(F.col("batch") == batch).select("text_sha256").hint("merge")
        missing = entries.join(there, "text_sha256", "left_anti").withColumn("batch", F.lit(batch))
        missing.repartition(self.buckets, "text_sha256").write.insertInto(self.table)
