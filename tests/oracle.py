"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["purchase_orders", "price_sheet", "establishments", "municipalities"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()]


KINDS = {"BIGINT": "integer", "INTEGER": "integer", "HUGEINT": "integer", "SMALLINT": "integer", "DOUBLE": "number", "FLOAT": "number", "VARCHAR": "string",
         "DATE": "date", "TIMESTAMP": "timestamp", "BOOLEAN": "boolean"}
SPARK_KINDS = {"bigint": "integer", "int": "integer", "double": "number", "timestamp_ntz": "timestamp"}


def kind_of_duck(type_) -> str:
    """Integers of all widths are one kind, and so are floating and decimal numbers."""
    name = str(type_)
    return "array" if name.endswith("[]") else "number" if name.startswith("DECIMAL") else KINDS.get(name, name)


def kind_of_spark(type_) -> str:
    name = type_.simpleString()
    return "array" if name.startswith("array") else SPARK_KINDS.get(name, name)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = list(zip(rel.columns, map(kind_of_duck, rel.types)))
    return cols, [tuple(_norm(v) if v is not None else None for v in r) for r in rel.fetchall()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same(df, con, sql, ordered: bool = False):
    """Same columns (names, order and kinds of types) and the same rows as a multiset (or in order)."""
    cols, expected = rows_of_duck(con, sql)
    own = [(f.name, kind_of_spark(f.dataType)) for f in df.schema.fields]
    assert own == cols, f"columns differ: {own} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs reference {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        ok = len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e))
        assert ok, f"row {i} differs:\n spark     {g}\n reference {e}"
