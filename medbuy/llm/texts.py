"""Shared steps of the text operators: mapping Arrow batches, labelled samples, staged tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's `spark.checkpoint.dir`, which every executor must see.

    Only a session that runs within one local process may go without that setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="medbuy-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back, so later jobs neither recompute nor lose it."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def each_batch(answer: Callable[[pa.RecordBatch], pa.RecordBatch], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`answer` of every batch of a task.

    Python workers outlive their tasks, so memory that Arrow no longer uses then goes back to the system.
    """
    yield from map(answer, batches)
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, id_column: str, text_column: str, schema: str,
              compute: Callable[[pa.Array, pa.Array], list]) -> DataFrame:
    """Apply `compute(ids, texts)`, which returns the output columns, to every Arrow batch."""

    def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = compute(batch.column(0), batch.column(1))
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    names = [part.split()[0] for part in schema.split(",")]
    return chosen.mapInArrow(partial(each_batch, answer), schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, learn: Callable) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most `most_rows` labelled documents, chosen by a hash of their id.

    `learn(doc_id column)` says which documents may be learned from. Labels that are null are left
    out. The chosen ids are at most `most_rows`, so they are broadcast and the texts are not shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.coalesce(learn(F.col("doc_id")), F.lit(False)))
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    )
    return rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam updates for a list of arrays, in place."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.mean, self.square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for value, gradient, mean, square in zip(self.values, gradients, self.mean, self.square, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= scale * mean / (np.sqrt(square) + 1e-8)
