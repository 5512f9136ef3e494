"""Collision-free order numbers: each line, in `seq` order, takes the smallest
number at least its own that no earlier line holds.

Seen from the numbers, this is a sweep from the smallest one upwards: each
number goes to the lowest `seq` among the lines that wait for it, and the others
wait for the next. Up to the largest order number, only as many lines can be
placed as there are numbers (900,000 for six digits), however large the feed.
Which ones is decided in parallel: a line that finds no number among some of the
lines finds none among all of them either, so every task drops such lines from
its own share until few enough are left for one sweep. All dropped lines hold
the numbers beyond the largest order number, in `seq` order.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.operators.ranking import numbered
from medbuy.storage import ensure_checkpoint_dir

_PLACED = "seq long, order_no long, final_order_no long"


def sweep(seq: np.ndarray, order_no: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the lines that get a number up to `last`, and these numbers.

    Lines wait as plain ranks by `seq`, and only the lines of one number are turned
    into Python objects at a time.
    """
    by_seq = np.argsort(seq, kind="stable")
    ranked = order_no[by_seq]
    ranks = np.argsort(ranked, kind="stable")
    numbers, starts = np.unique(ranked[ranks], return_index=True)
    ends = np.append(starts[1:], len(ranks))
    waiting: list[int] = []
    placed, finals = array("q"), array("q")
    free = i = 0
    while i < len(numbers) or waiting:
        if not waiting:
            free = int(numbers[i])
        if free > last:
            break
        if i < len(numbers) and numbers[i] == free:
            # No more lines can be placed than numbers are left, and these are the first ones by `seq`.
            for rank in ranks[starts[i]:min(ends[i], starts[i] + last - free + 1)].tolist():
                heappush(waiting, rank)
            i += 1
        placed.append(heappop(waiting))
        finals.append(free)
        free += 1
    return by_seq[np.frombuffer(placed, np.int64)], np.frombuffer(finals, np.int64)


def _placed_per_task(lines: DataFrame, last: int) -> DataFrame:
    """The lines that find a number up to `last` among the lines of their own task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = [(b["seq"].to_numpy(), b["order_no"].to_numpy()) for b in batches]
        if shares:
            seq, order_no = (np.concatenate(x) for x in zip(*shares, strict=True))
            shares.clear()
            kept, finals = sweep(seq, order_no, last)
            yield pa.RecordBatch.from_arrays([pa.array(seq[kept]), pa.array(order_no[kept]), pa.array(finals)], names=["seq", "order_no", "final_order_no"])

    return lines.select("seq", "order_no").mapInArrow(run, _PLACED)


def unique_order_numbers(spark: SparkSession, orders: DataFrame, chunk_lines: int = 2_000_000) -> DataFrame:
    """One row per distinct line: `seq`, `order_no` and the collision-free `final_order_no`.

    A task sweeps about `chunk_lines` lines at a time, or twice the range of order
    numbers if that is more.
    """
    ensure_checkpoint_dir(spark)
    lines = orders.select("seq", "order_no").distinct().checkpoint()
    size = lines.agg(F.min("order_no").alias("first"), F.max("order_no").alias("last"), F.count(F.lit(1)).alias("lines")).first()
    if not size.lines:
        return spark.createDataFrame([], _PLACED)
    most = max(chunk_lines, 2 * (size.last - size.first + 1))  # so that each round at least halves the lines
    left, contenders = size.lines, lines
    while left > most:
        contenders = _placed_per_task(contenders.repartition(-(-left // most)), size.last).checkpoint()
        left = contenders.count()
    placed = _placed_per_task(contenders.repartition(1), size.last).checkpoint()
    beyond = numbered(lines.join(placed, "seq", "left_anti"), ["seq"], "place")
    return placed.unionByName(beyond.select("seq", "order_no", (F.col("place") + size.last).alias("final_order_no")))
