"""Ready-made jobs over a folder of `documents`, `labels`, `benchmark` and `pages` tables.

Each is a function of the session and the folder. Models are fitted on the share of labelled rows
that their hash assigns to learning; `held_out` marks the rows that no model has seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.llm import byte_bpe, decontamination, language, main_text, near_duplicates, page_examples, piece_bpe, quality, ranked_search, repeats, token_files, toxicity, whitening
from medbuy.llm.digest_index import DigestIndex
from medbuy.llm.texts import labelled_sample, shared_folder

SAMPLE_ROWS = 4000  # most labelled documents that a model is fitted on
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, with disguised words restored first."""
    docs = read(spark, folder, "documents")
    costs = toxicity.character_model(docs)
    sample = labelled_sample(docs, read(spark, folder, "labels"), "toxic", SAMPLE_ROWS, lambda i: _fold(i, 5) != 0)
    return _scored(toxicity.score_toxicity(docs, toxicity.train(*sample, costs)), TOXIC_FROM)


def quality_network(spark: SparkSession, folder: str) -> quality.ByteNetwork:
    """The byte network fitted to the folder's labelled documents."""
    sample = labelled_sample(read(spark, folder, "documents"), read(spark, folder, "labels"), "quality", SAMPLE_ROWS, lambda i: _fold(i, 5) != 0)
    return quality.train(*sample)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return _scored(quality.score_quality(read(spark, folder, "documents"), quality_network(spark, folder)), GOOD_FROM)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its exact copies stays; starts from an empty index."""
    return DigestIndex(spark, shared_folder(spark, "digest-index")).add(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the smallest id among the documents that are at least 85 % similar, directly or by way of others."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), 85).select("doc_id", "n_shingles", "component_id", "kept")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document contains for four fifths or more."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without its surroundings."""
    model = main_text.train(page_examples.labelled_pages())
    return main_text.extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"), model).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages that appeared earlier, and a digest of the others."""
    return repeats.without_repeats(read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    docs = read(spark, folder, "documents")
    model = language.train(*language.language_sample(docs, lambda i: _fold(i, 3) != 1, SAMPLE_ROWS))
    return language.identify_language(docs, model).select(
        "doc_id", F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as packed files, and describe them from those files."""
    path = shared_folder(spark, "token-files")
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_token_files(read(spark, folder, "documents"), path, file.read(), end_id=2)
    return token_files.read_token_files(spark, path)


def byte_bpe_tokens() -> list[bytes]:
    with open(_tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return byte_bpe.read_ranks(file)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of each document, decoded again, as counts and digests."""
    return byte_bpe.round_trip_digests(read(spark, folder, "documents"), byte_bpe_tokens())


def piece_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, decoded again, as counts and digests."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    decoded = piece_bpe.round_trip(read(spark, folder, "documents"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of each embedding on up to 32 principal components, with unit variance.

    `deviation` is null where it exceeds a long.
    """
    vectors = read(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    model = whitening.fit(vectors)
    whitened = whitening.whiten(vectors, model)
    error = whitening.identity_error(whitened, model)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
