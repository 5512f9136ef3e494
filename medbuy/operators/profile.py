"""Column profiles: type, row count and non-null count of every column of a table.

One aggregation pass per table computes every count at once; the per-column
counts are then unpivoted into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def simple_type(dtype: T.DataType) -> str:
    """Lower-case type name: string, bigint, int, date, timestamp, boolean, ..."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of `df`: table_name, column_name, data_type, row_count, non_null."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(simple_type(f.dataType)).alias("data_type"),
                 F.col(f"n{i}").alias("non_null"))
        for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))
    ]))
    return counts.select(F.col("__rows").alias("row_count"), cells.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "c.data_type",
        F.col("row_count").cast("long").alias("row_count"), F.col("c.non_null").cast("long").alias("non_null"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = profile_columns(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def _duck_profile(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
        f"count({c}) AS non_null FROM {table}"
        for c, t in columns
    ]
    return " UNION ALL ".join(parts)


def _stored(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, simple_type(f.dataType)) for f in schema.fields]


def _profile_sql() -> str:
    from medbuy.schemas import TABLES

    return " UNION ALL ".join(_duck_profile(name, _stored(schema)) for name, schema in TABLES.items())


# The four tables as declared; the stored Parquet types match the declaration.
COLUMN_PROFILE_SQL = _profile_sql()
