import hashlib
import os
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medbuy.llm import byte_bpe, queries
from medbuy.llm.digest_index import DigestIndex
from medbuy.llm.texts import shared_folder
from medbuy.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import ODD_TEXTS, no_documents, odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(data):
    return hashlib.sha256(data).hexdigest()


def folder_rows(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


@pytest.fixture(scope="module")
def tokens():
    return queries.byte_bpe_tokens()


def test_exact_copies(spark, small_dir):
    rows = [tuple(r) for r in folder_rows(spark, small_dir).collect()] + [(10**6, " a\tb "), (10**6 + 1, "ab"), (10**6 + 2, "a  b  "), (10**6 + 3, None)]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, sha(t.encode())) for t, g in groups.items() for _, i in g}
    index = DigestIndex(spark, shared_folder(spark, "index"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in index.add(docs).collect()}
    assert got == expected
    again = index.add(docs.union(spark.createDataFrame([(5 * 10**6, "quite new")], docs.schema))).where("kept").collect()
    assert [r.doc_id for r in again] == [5 * 10**6]


def test_index_reopens_with_its_own_buckets(spark):
    path = shared_folder(spark, "index")
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 200).alias("text"))
    first = DigestIndex(spark, path, buckets=8)
    assert first.add(docs).where("kept").count() == 200
    spark.sql(f"DROP TABLE {first.table}")  # another session doesn't know the table; its files stay
    again = DigestIndex(spark, path, buckets=3)
    assert again.buckets == 8 and again.entries().count() == 200
    assert again.add(docs).where("kept").count() == 0 and again.new_rows(docs).count() == 0
    assert again.entries().count() == 200


def test_named_batch_runs_again_without_losing_rows(spark):
    index = DigestIndex(spark, shared_folder(spark, "index"))
    old, new = (spark.createDataFrame([(i, f"text {i % 7}") for i in rows], "doc_id long, text string") for rows in (range(3), range(10, 30)))
    index.add(old, batch="old")
    runs = [sorted(map(tuple, index.add(new, batch="new").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and sum(r[3] for r in runs[0]) == 4
    assert sorted(index.new_rows(new, batch="new").select("doc_id").collect()) == sorted((r[0],) for r in runs[0] if r[3])
    assert index.entries().count() == 7 and index.add(new, batch="later").where("kept").count() == 0


def test_new_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    got = DigestIndex(spark, shared_folder(spark, "index")).new_rows(docs)
    strip = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    assert got.schema.simpleString() == docs.schema.simpleString()
    assert sorted(strip(r.text) for r in got.collect()) == sorted({strip(t) for _, t in ODD_TEXTS})
    assert DigestIndex(spark, shared_folder(spark, "index")).new_rows(no_documents(spark)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd rows"])
def test_byte_bpe_matches_tiktoken(spark, small_dir, tokens, which):
    docs = folder_rows(spark, small_dir) if which == "small" else odd_documents(spark).where("doc_id is not null and doc_id != 5")
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    expected = {}
    for r in docs.collect():
        ids = encoding.encode_ordinary(r.text or "")
        expected[r.doc_id] = (len(ids), sha(" ".join(map(str, ids)).encode()), sha((r.text or "").encode()))
    got = byte_bpe.round_trip_digests(docs, tokens).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == expected


def test_split_characters_and_offsets(tokens):
    text = "naïve 🙂 東京 don't"
    ids = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}).encode_ordinary(text)
    assert "".join(byte_bpe.decode_stream(tokens, ids)) == text
    spans = byte_bpe.token_offsets(tokens, ids)
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    assert all(text[a:b].encode().find(tokens[i]) >= 0 for i, (a, b) in zip(ids, spans, strict=True))


@pytest.mark.parametrize("which", ["small", "odd rows"])
def test_token_files(spark, small_dir, which):
    docs = (folder_rows(spark, small_dir) if which == "small" else odd_documents(spark).where("doc_id is not null and doc_id != 5")).repartition(3)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    path = shared_folder(spark, "tokens")
    with open(file, encoding="utf-8") as text:
        write_token_files(docs, path, text.read(), end_id=2)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected


def test_no_documents(spark, tokens):
    path = shared_folder(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as text:
        write_token_files(no_documents(spark), path, text.read(), end_id=2)
    assert read_token_files(spark, path).count() == 0 and byte_bpe.encode_texts(no_documents(spark), tokens).count() == 0
    assert byte_bpe.encode_texts(odd_documents(spark), tokens).where(F.size("ids") == 0).count() == 2
