"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the documents that the one before it kept. Stages are written as Parquet to the
session's shared folder, so a lost executor costs only the tasks it ran.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from medbuy.llm import byte_bpe, decontamination, near_duplicates, quality, queries
from medbuy.llm.digest_index import DigestIndex
from medbuy.llm.texts import shared_folder, staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network, fitted to the folder's labels, doesn't reject."""
    return quality.good_documents(docs, queries.quality_network(spark, folder), queries.GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str, index_path: str | None = None) -> DataFrame:
    """One document of each text, white space aside.

    With a lasting index at `index_path`, texts of folders that were processed before go as well.
    """
    return DigestIndex(spark, index_path or shared_folder(spark, "digest-index")).new_rows(docs, batch=folder)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_duplicates.one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contained_items(docs, queries.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_texts(docs, queries.byte_bpe_tokens())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Token ids of the documents in `folder` that pass every stage.

    `index_path` names an index of texts to keep between runs. A folder that is processed again, as
    after a stop, gives the same result.
    """
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        if stage is drop_exact_copies:
            stage = partial(stage, index_path=index_path)
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
