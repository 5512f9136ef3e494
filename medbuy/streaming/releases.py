"""A current price table keyed by product code, upserted one sheet release at a time.

Two bucketed tables are kept: the listing keys seen so far (product code,
file, row), which make re-merging a release a no-op, and the current row per
product code. Both are bucketed by product code, so a release rewrites only
the buckets of the codes it lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.operators.history import LATEST_COLUMNS
from medbuy.streaming.tables import BUCKET, bucket_of, parts_of, read_parts, read_table, replace_parts, upsert_by_key


def merge_release(
    spark: SparkSession, release: DataFrame, table_path: str, listings_path: str, buckets: int = 64
) -> None:
    """Upsert one release (price-list rows of one sheet date) into the current price table."""
    rows = release.where(F.col("ggrem_code").isNotNull())
    keys = rows.select("ggrem_code", "src_file", "src_row").distinct()
    upsert_by_key(spark, keys, listings_path, ["ggrem_code", "src_file", "src_row"], buckets, ["ggrem_code"])
    candidates = rows.select("ggrem_code", *LATEST_COLUMNS).withColumn(BUCKET, bucket_of(["ggrem_code"], buckets))
    touched = parts_of(candidates)
    if not touched:
        return
    pool = candidates
    stored = read_parts(spark, table_path, touched)
    if stored is not None:
        pool = pool.unionByName(stored.drop("listings"))
    latest = F.max_by(F.struct(*LATEST_COLUMNS), F.struct("sheet_date", "src_file", "src_row"))
    current = pool.groupBy(BUCKET, "ggrem_code").agg(latest.alias("r")).select(
        BUCKET, "ggrem_code", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS]
    )
    counts = read_parts(spark, listings_path, touched).groupBy("ggrem_code").agg(
        F.count(F.lit(1)).alias("listings")
    )
    replace_parts(spark, current.join(counts, "ggrem_code", "left"), table_path)


def merge_releases(spark: SparkSession, prices: DataFrame, table_path: str, listings_path: str,
                   buckets: int = 64) -> DataFrame:
    """Merge every release of `prices` in sheet-date order; returns the final table.

    Releases are monthly, so the loop runs once per sheet date, each merge a
    distributed job over that release only.
    """
    dates = sorted(r[0] for r in prices.select("sheet_date").distinct().collect() if r[0] is not None)
    for d in dates:
        merge_release(spark, prices.where(F.col("sheet_date") == F.lit(d)), table_path, listings_path, buckets)
    return read_current(spark, table_path)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current price table: one row per product code with its listing count."""
    return read_table(spark, table_path).select("ggrem_code", *LATEST_COLUMNS, "listings")
