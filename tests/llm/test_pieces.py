"""The table of encoded pieces: memory per piece, and ids that don't depend on what it holds; what workers keep after a task."""

from __future__ import annotations

import subprocess
import sys
import tracemalloc

import pyarrow as pa

from medbuy.llm import byte_bpe
from medbuy.llm.pieces import PieceEncoder


def test_known_pieces_take_little_memory():
    tokenizer = byte_bpe.tokenizer_from_ranks([bytes([b]) for b in range(256)])
    # Made-up words, all different, in one text per thousand.
    texts = [" ".join(f"w{i:x}" for i in range(a, a + 1000)) for a in range(0, 200_000, 1000)]
    encoder = PieceEncoder(tokenizer, True, False)
    list(encoder.encode(pa.array(["first"])))  # builds the tables that all encoders share
    tracemalloc.start()
    try:
        for text in texts:
            for _ in encoder.encode(pa.array([text])):
                pass
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert encoder.pieces >= 200_000 and held < 120 * encoder.pieces
    for text in (texts[0], texts[100], texts[-1]):  # known by now
        ids = [ids.tolist() for _, ids, _ in encoder.encode(pa.array([text]))]
        assert bytes(i for part in ids for i in part) == text.encode()


def measured(code: str) -> int:
    """The number that `code` prints in a process of its own, as Python workers are."""
    return int(subprocess.run([sys.executable, "-c", code], check=True, capture_output=True, text=True).stdout)


def test_encoding_starts_no_threads():
    assert measured("""
import os
os.environ.pop("TOKENIZERS_PARALLELISM", None)
os.environ["RAYON_NUM_THREADS"] = "4"
import pyarrow as pa
from medbuy.llm import byte_bpe
from medbuy.llm.pieces import PieceEncoder
encoder = PieceEncoder(byte_bpe.tokenizer_from_ranks([bytes([b]) for b in range(256)]), True, False)
before = len(os.listdir("/proc/self/task"))
list(encoder.encode(pa.array([" ".join(map(str, range(5000)))])))
print(len(os.listdir("/proc/self/task")) - before)
""") == 0


def test_memory_of_a_task_is_given_back():
    assert measured("""
import pyarrow as pa
from medbuy.llm.texts import each_batch
released = []
pool = pa.default_memory_pool()
pa.default_memory_pool = lambda: type("Pool", (), {"release_unused": lambda self: released.append(pool.bytes_allocated())})()
batches = (pa.RecordBatch.from_arrays([pa.array(range(100_000))], names=["n"]) for _ in range(3))
rows = sum(batch.num_rows for batch in each_batch(lambda batch: batch.slice(0, 10), batches))
print(len(released) * rows)
""") == 30
