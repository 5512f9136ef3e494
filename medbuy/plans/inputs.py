"""Shared derivations of the four input tables used by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medbuy.operators import catalog as cat
from medbuy.operators import pricing, registry
from medbuy.sources.tables import read_table


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_orders")


def sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_sheet")


def establishments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "establishments")


def municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "municipalities")


def catalog(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """The unsorted product catalog, prices cleaned leniently."""
    return cat.product_catalog(sheet(spark, folder), extra=extra)


def hospitals(spark: SparkSession, folder: str, masked: bool = False) -> DataFrame:
    """The hospital registry with geography, unmasked unless asked."""
    return registry.hospital_registry(establishments(spark, folder), municipalities(spark, folder), masked=masked)


def laboratories(spark: SparkSession, folder: str, masked: bool = False) -> DataFrame:
    makers = cat.manufacturer_ids(sheet(spark, folder))
    return registry.laboratory_registry(
        establishments(spark, folder), municipalities(spark, folder), makers, masked=masked
    )


def priced(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """The flagship priced orders with the default rates and lenient years."""
    return pricing.priced_orders(orders(spark, folder), hospitals(spark, folder), catalog(spark, folder), **kwargs)


def priced_line_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The priced orders summed per line, for reports that need no single price."""
    return pricing.priced_line_sums(orders(spark, folder), hospitals(spark, folder), catalog(spark, folder))
