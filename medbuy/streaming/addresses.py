"""The address history of companies, kept current one yearly listing at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.operators.registry import HISTORY_COLUMNS, merged_address_history
from medbuy.streaming.tables import BUCKET, bucket_of, parts_of, read_parts, read_table, replace_parts


def merge_listing(spark: SparkSession, listing: DataFrame, path: str, buckets: int = 16) -> None:
    """Merge one year's listing into the history at `path`: changed addresses close a period and open another.

    Years are merged in ascending order; merging the latest one again changes
    nothing. Only companies of the listing's buckets are read and written.
    """
    stored = read_parts(spark, path, parts_of(listing.select(bucket_of(["cnpj"], buckets).alias(BUCKET))))
    history = spark.createDataFrame([], "cnpj string, valid_from int, id_municipio string, cep string, numero string, logradouro string, bairro string") if stored is None else stored
    merged = merged_address_history(history, listing)
    replace_parts(spark, merged.withColumn(BUCKET, bucket_of(["cnpj"], buckets)), path)


def merge_listings(spark: SparkSession, establishments: DataFrame, path: str, buckets: int = 16) -> DataFrame:
    """Merge every year of the registry in turn; returns the final history."""
    for year in sorted(r.ano for r in establishments.select("ano").distinct().collect()):
        merge_listing(spark, establishments.where(F.col("ano") == year), path, buckets)
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*HISTORY_COLUMNS)
