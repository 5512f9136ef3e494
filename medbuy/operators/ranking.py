"""Row numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.storage import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id holds the partition above these bits and the row below


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add `name`: 1, 2, ... in ascending `order`, nulls first.

    Rows are range-partitioned and sorted, so each task numbers its own range; the
    sizes of the ranges before it, one row per task, are then added. The number of
    tasks follows the input. `order` should tell all rows apart, or ties may change
    places between runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
        .withColumn("_range", F.shiftright("_id", _ROW_BITS))
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    row = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_range").select(*df.columns, (F.col("_offset") + row + 1).alias(name))
