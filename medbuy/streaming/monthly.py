"""The cleaned order feed kept as a table split by order month.

Loading a batch renews only the months it touches: lines whose `seq` they don't
hold yet are added, and stored lines are not written again. So a load costs as
much as its own lines, but for a look at the stored `seq` values. A reader can read
one month alone, and any batching of the feed ends in the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.schemas import PURCHASE_ORDERS
from medbuy.streaming.tables import extend_parts, parts_of, read_parts, read_table

MONTH = "order_month"


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    month = F.col(MONTH).cast("date").alias(MONTH)
    return read_table(spark, path, MONTH).select(*[f.name for f in PURCHASE_ORDERS.fields], month)


def load_orders_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of feed lines into the month-partitioned table at `path`."""
    lines = batch.withColumn(MONTH, F.trunc("order_date", "month"))
    months = parts_of(lines, MONTH)
    if not months:
        return
    new, stored = lines.dropDuplicates(["seq"]), read_parts(spark, path, months, MONTH)
    if stored is not None:
        new = new.join(stored.select("seq"), "seq", "left_anti")
    extend_parts(spark, new, path, MONTH)
