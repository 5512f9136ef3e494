import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from medbuy.llm import piece_bpe
from tests.llm.texts import no_documents, odd_documents

# Made up for the test: runs of spaces, marks, symbols, scripts, line ends and names of special tokens.
FRAGMENTS = ["▁", " ", "  ", "   ", "a", "the", "ing", "St", "\n", "é", "日", "\x00", "🙂", "́", "0", "12", ".", ",", "<0x0A>", "</s>", "\t", "\r\n", "e", "r", "«", "…"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_same_ids_as_the_library(model):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(5000)] + [" " * n for n in range(100)]
    table = piece_bpe.PrefixTable(model)
    assert [table.encode(t).tolist() for t in texts] == table.processor.encode(texts)


def test_each_prefix_has_the_last_token_of_its_own_encoding(model):
    table = piece_bpe.PrefixTable(model)
    text = "▁unbelievable▁▁▁strawberries"
    assert table._last_tokens(text)[1:] == [table.merged(text[:n])[-1] for n in range(1, len(text) + 1)]


@pytest.mark.parametrize("which", ["small", "odd rows"])
def test_whole_texts_return(spark, small_dir, model, which):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet") if which == "small" else odd_documents(spark)
    encoded = piece_bpe.encode_texts(docs, model)
    processor = SentencePieceProcessor(model_proto=model)
    key = lambda row: (str(row[0]), row[1])
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=key) == sorted(((i, processor.encode(t)) for i, t in texts), key=key)
    decoded = [(r.doc_id, r.text) for r in piece_bpe.decode_ids(encoded, model).collect()]
    assert sorted(decoded, key=key) == sorted(texts, key=key)
    both = [tuple(r) for r in piece_bpe.round_trip(docs, model).collect()]
    assert sorted(both, key=key) == sorted(((i, processor.encode(t), t) for i, t in texts), key=key)


def test_no_documents_and_null_ids(spark, model):
    assert piece_bpe.decode_ids(piece_bpe.encode_texts(no_documents(spark), model), model).count() == 0
    nothing = no_documents(spark).select("doc_id", F.lit(None).cast("array<int>").alias("ids")).union(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"))
    assert [r.text for r in piece_bpe.decode_ids(nothing, model).collect()] == [""]
