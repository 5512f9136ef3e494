"""Reproducible synthetic facts drawn from dimension tables.

Every random value is a hash of (seed, seq, field), so a row's draws depend on
nothing but its own identity: the same seed gives the same table on any number
of partitions. A dimension is indexed 0..n-1 in parallel, and a fact picks its
row by an equi-join on the drawn index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.operators.ranking import numbered

STATUSES_DRAWN = ["Aceito", "Pendente de Aceite", "Em Aprovação"]
ORDER_NO_RANGE = (100000, 999999)
QUANTITY_RANGE = (1, 30)


def draw(seed: int, seq: Column, field: str, n) -> Column:
    """A uniform integer in 0..n-1 from the hash of (seed, seq, field)."""
    h = F.xxhash64(F.lit(int(seed)), seq, F.lit(field))
    return F.pmod(h, n if isinstance(n, Column) else F.lit(int(n)))


def index_rows(dim: DataFrame, order: list[str]) -> DataFrame:
    """Add `row_idx` 0..n-1, a dense index that depends only on the rows, not on partitioning.

    Rows are in the order of a small hash and then of the `order` columns.
    """
    keyed = dim.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(64)))
    return numbered(keyed, ["_bucket", *order], "_number").select(*dim.columns, (F.col("_number") - 1).alias("row_idx"))


def _checked_count(dim: DataFrame, what: str) -> Column:
    """Row count of `dim` as a scalar subquery; the job fails when it is 0."""
    n = dim.select(F.count(F.lit(1))).scalar()
    return F.when(n > 0, n).otherwise(F.raise_error(F.lit(f"cannot draw from an empty {what}")).cast("long"))


def sample_foreign_key(
    facts: DataFrame, dim: DataFrame, key: str, order: list[str], seed: int, out: str | None = None,
    what: str = "dimension",
) -> DataFrame:
    """Give each fact (by `seq`) the `key` of a dimension row drawn uniformly with replacement.

    A key repeated on k dimension rows is drawn k times as often. An empty
    dimension fails the job.
    """
    out = out or key
    # An empty side would let the optimizer drop the join before any draw
    # runs, so emptiness is checked up front (a one-row probe, not a count).
    if dim.isEmpty():
        raise ValueError(f"cannot draw from an empty {what}")
    indexed = index_rows(dim.select(*order), order).select(F.col(key).alias(out), "row_idx")
    n = _checked_count(dim, what)
    drawn = facts.withColumn("_idx", draw(seed, F.col("seq"), out, n))
    return drawn.join(indexed, drawn["_idx"] == indexed["row_idx"]).drop("_idx", "row_idx")


def draw_hospital_keys(lines: DataFrame, hospitals: DataFrame, seed: int) -> DataFrame:
    """One hospital tax id per distinct `seq`, drawn from the registry rows."""
    seqs = lines.select("seq").distinct()
    order = ["cnpj", "razao_social", "cnae_2_primaria", "id_municipio", "cep", "numero"]
    return sample_foreign_key(seqs, hospitals, "cnpj", order, seed, what="hospital registry").select("seq", "cnpj")


def synthesize_orders(
    spark: SparkSession,
    hospitals: DataFrame,
    catalog: DataFrame,
    n: int = 1_000_000,
    seed: int = 0,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2025, 1, 31),
) -> DataFrame:
    """A synthetic order table of `n` lines drawn from the hospital registry and catalog.

    Uniform, independent draws: order number 100000-999999, a hospital
    registry row, a catalog row, one of three statuses, quantity 1-30, a day
    from `start` to `end` inclusive, contract or spot.
    """
    facts = spark.range(n).select(F.col("id").alias("seq"))
    seq = F.col("seq")
    days = (end - start).days + 1
    lo, hi = ORDER_NO_RANGE
    qlo, qhi = QUANTITY_RANGE
    base = facts.select(
        "seq",
        (F.lit(lo) + draw(seed, seq, "order_no", hi - lo + 1)).cast("long").alias("order_no"),
        F.element_at(F.array(*[F.lit(s) for s in STATUSES_DRAWN]),
                     (draw(seed, seq, "status", len(STATUSES_DRAWN)) + 1).cast("int")).alias("status"),
        (F.lit(qlo) + draw(seed, seq, "quantity", qhi - qlo + 1)).cast("long").alias("quantity"),
        F.date_add(F.lit(start), draw(seed, seq, "order_date", days).cast("int")).alias("order_date"),
        F.when(draw(seed, seq, "strategy", 2) == 0, F.lit("Contrato")).otherwise(F.lit("Spot")).alias("strategy"),
    )
    h_order = ["cnpj", "razao_social", "cnae_2_primaria", "id_municipio", "cep", "numero"]
    with_h = sample_foreign_key(base, hospitals, "cnpj", h_order, seed, what="hospital registry")
    c_order = ["src_file", "src_row", "ean"]
    with_p = sample_foreign_key(with_h, catalog, "ean", c_order, seed, what="product catalog")
    return with_p.select("seq", "order_no", "cnpj", "ean", "status", "quantity", "order_date", "strategy")
