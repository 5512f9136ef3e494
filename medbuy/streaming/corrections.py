"""A table of priced order lines that late price sheets correct.

The table is split by order month. A sheet that arrives after later ones comes
into force between two known listings, so it re-prices only lines that were
ordered from its date on and still have an older listing, or none. Only the
months of such lines are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.functions import barcode, regional_rate
from medbuy.operators.joins import sized_broadcast
from medbuy.operators.pricing import line_total
from medbuy.schemas import REGIONAL_TAX_RATES
from medbuy.storage import staged
from medbuy.streaming.tables import parts_of, read_parts, read_table, replace_parts

MONTH = "order_month"


def write_priced_lines(spark: SparkSession, priced: DataFrame, path: str) -> None:
    """Start the table at `path` with lines of `orders_at_price_in_force`."""
    replace_parts(spark, priced.withColumn(MONTH, F.trunc("order_date", "month").cast("string")), path, MONTH)


def read_priced_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MONTH).drop(MONTH)


def apply_release(
    spark: SparkSession, release: DataFrame, path: str, regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES
) -> DataFrame:
    """Bring one late sheet's catalog rows into force, and list each corrected line with its old and new price.

    Applying a sheet again corrects nothing, as its lines then have its listing.
    """
    newest = F.max_by(F.struct("sheet_date", "ggrem_code", "avg_price"), F.struct("src_file", "src_row"))
    listed = sized_broadcast(staged(release.select(barcode(F.col("ean")).alias("ean"), "sheet_date", "src_file", "src_row", "ggrem_code", "avg_price").where(
        F.col("ean").isNotNull()).groupBy("ean").agg(newest.alias("new")), "late-listings"))
    affected = (F.col("order_date") >= F.col("new.sheet_date")) & (F.col("sheet_date").isNull() | (F.col("sheet_date") < F.col("new.sheet_date")))
    since = release.agg(F.min("sheet_date")).first()[0]
    stored = read_table(spark, path, MONTH)
    changed = staged(stored.where(F.col(MONTH) >= F.trunc(F.lit(since).cast("date"), "month")).join(listed, "ean").where(affected), "late-corrections")
    months = parts_of(changed, MONTH)
    price = F.col("new.avg_price") * (F.lit(1.0) + regional_rate(F.col("regiao"), regional_rates))
    corrected = {
        "sheet_date": F.col("new.sheet_date"), "ggrem_code": F.col("new.ggrem_code"), "list_price": F.col("new.avg_price"),
        "unit_price": price, "total_price": line_total(F.col("canonical_status"), F.col("quantity"), price),
    }
    if months:
        # A barcode has one row in `listed`, so this keeps each stored line once, and no line is moved.
        lines = read_parts(spark, path, months, MONTH).join(listed, "ean", "left")
        renewed = lines.withColumns({name: F.when(affected, value).otherwise(F.col(name)) for name, value in corrected.items()})
        replace_parts(spark, renewed.select(stored.columns), path, MONTH)
    return changed.select(
        "seq", "ean", "order_date", F.col("sheet_date").alias("old_sheet_date"), F.col("list_price").alias("old_list_price"),
        F.col("total_price").alias("old_total_price"), F.col("new.avg_price").alias("list_price"), corrected["total_price"].alias("total_price"),
    )
