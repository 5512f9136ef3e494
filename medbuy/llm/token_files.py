"""Compact binary token files in patched frame-of-reference blocks.

A file row is a segment: the ids of consecutive documents, each followed by the end id, cut into
blocks of 128 ids. A block stores its minimum and packs the differences from it with as many bits
as nine tenths of them need. The few larger ones are exceptions: their upper bits go to a list with
their places. The start of every block is kept, so a reader can unpack any range of ids alone.

Segments are written as Parquet rows, so Spark commits, splits and reads them on any storage.
Documents are in ascending order of id (null ids first; rows that share an id stay next to each
other). An empty table gives no segments; a null or empty text is the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.llm.pieces import task_encoder

BLOCK, PACKED_SHARE = 128, 0.9
SEGMENT_SCHEMA = ("part int, part_start long, n_ids int, doc_ids array<long>, doc_sizes array<int>, minima array<int>, "
                  "widths binary, starts array<int>, packed binary, exception_places array<int>, exception_bits array<int>")
_NAMES = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of packed ids; the last block is filled up with its last id."""
    blocks = np.pad(ids.astype(np.int64), (0, -len(ids) % BLOCK), mode="edge" if len(ids) else "constant").reshape(-1, BLOCK)
    minima = blocks.min(axis=1) if len(blocks) else np.zeros(0, np.int64)
    rest = blocks - minima[:, None]
    common = np.partition(rest, int(BLOCK * PACKED_SHARE) - 1, axis=1)[:, int(BLOCK * PACKED_SHARE) - 1] if len(blocks) else minima
    widths = np.ceil(np.log2(common + 1)).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(widths * BLOCK // 8)))
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = (rest[own][:, :, None] >> np.arange(width) & 1).astype(np.uint8)
        packed[starts[own][:, None] + np.arange(width * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1)
    upper = (rest >> widths[:, None]).ravel()
    places = np.flatnonzero(upper)
    return {"minima": minima, "widths": widths.astype(np.uint8), "starts": starts, "packed": packed, "places": places, "bits": upper[places]}


def unpack(minima: np.ndarray, widths: np.ndarray, starts: np.ndarray, packed: np.ndarray, places: np.ndarray, bits: np.ndarray,
           first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks `first` to `last`, the fill of the last block included."""
    span = slice(first, len(minima) if last is None else last)
    minima, widths, starts = minima[span].astype(np.int64), widths[span].astype(np.int64), starts[span]
    out = np.zeros((len(minima), BLOCK), np.int64)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        found = np.unpackbits(packed[starts[own][:, None] + np.arange(width * BLOCK // 8)], axis=1).reshape(len(own), BLOCK, width)
        out[own] = found @ (1 << np.arange(width))
    inside = (places >= first * BLOCK) & (places < (first + len(minima)) * BLOCK)
    at = places[inside] - first * BLOCK
    out.ravel()[at] |= bits[inside].astype(np.int64) << widths[at // BLOCK]
    return (out + minima[:, None]).ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                      spaces: bool = False, lower: bool = True) -> None:
    """Encode whole texts in ascending order of id and write them as token files under `path`.

    `spaces` and `lower` describe the tokenizer: whether white space has tokens of its own, and
    whether it lower-cases.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = task_encoder(tokenizer_json, spaces, lower), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column(0)
            for first, ids, bounds in encoder.encode(batch.column(1)):
                sizes = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end_id)
                p = pack(ids)
                row = [part, start, len(ids), doc_ids.slice(first, len(sizes)), sizes, p["minima"], p["widths"].tobytes(), p["starts"], p["packed"].tobytes(), p["places"], p["bits"]]
                yield pa.RecordBatch.from_arrays([_single(v, t) for v, t in zip(row, _TYPES, strict=True)], names=_NAMES)
                start += len(ids)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


_INTS = pa.list_(pa.int32())
_TYPES = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), _INTS, _INTS, pa.binary(), _INTS, pa.binary(), _INTS, _INTS]


def _single(value, kind: pa.DataType) -> pa.Array:
    """A column of one row; lists are built from whole arrays."""
    if pa.types.is_list(kind):
        values = value if isinstance(value, pa.Array) else pa.array(value, kind.value_type)
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind.value_type))
    return pa.array([value], kind)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    `start` counts the ids of all documents before it. Segments know their start within their part,
    so only one total per part is added up, in the order of the parts.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = sorted(segments.groupBy("part").agg(F.sum("n_ids")).collect())
    base = np.cumsum([0, *(n for _, n in totals)])
    part_base = {part: int(b) for (part, _), b in zip(totals, base, strict=False)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(k)[i] for k, n in enumerate(_NAMES)}
                ids = segment_ids(row)
                sizes = row["doc_sizes"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                begin = part_base[row["part"].as_py()] + row["part_start"].as_py()
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(begin + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def segment_ids(row: dict[str, pa.Scalar]) -> np.ndarray:
    """All ids of one segment."""
    ints = lambda name: row[name].values.to_numpy()
    data = lambda name: np.frombuffer(row[name].as_buffer(), np.uint8)
    ids = unpack(ints("minima"), data("widths"), ints("starts"), data("packed"), ints("exception_places"), ints("exception_bits"))
    return ids[: row["n_ids"].as_py()]
