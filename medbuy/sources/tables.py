"""Readers of the four procurement tables stored as Parquet.

Each reader checks the stored columns against the declared schema and casts
to it, so a missing column fails at once. Only the selected columns reach the
Parquet scan, and filters written later are pushed into it by the optimizer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medbuy.schemas import ESTABLISHMENT_TUPLE, TABLES


class MissingColumnError(ValueError):
    """A declared column is absent from the source."""


def conform(df: DataFrame, schema: T.StructType, source: str = "source") -> DataFrame:
    """Select the declared columns of `df`, cast to their declared types.

    Fails with `MissingColumnError` when a declared column is missing.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks declared column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of `purchase_orders`, `price_sheet`, `establishments`, `municipalities`."""
    schema = TABLES[name]
    return conform(spark.read.parquet(table_path(folder, name)), schema, name)


def scan_registry(spark: SparkSession, source: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a registry table from a Parquet path or a catalog table name.

    Keeps the declared columns (by default the six the registry jobs use),
    unchanged and with repeats, and fails when one is missing.
    """
    if schema is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in ESTABLISHMENT_TUPLE])
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return conform(df, schema, source)
