"""Reports that guide purchasing: which products matter, who supplies them, and what to buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.functions import tax_id_digits
from medbuy.operators import _sql as _q
from medbuy.operators.price_in_force import IN_FORCE_CTE
from medbuy.operators.pricing import cleaned_lines
from medbuy.schemas import CANCELLED


def joint_purchase_candidates(orders: DataFrame, current: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Products that at least two hospitals of one micro-region ordered in the same month.

    `current` is one registry record per tax id. Lines are first added up per
    hospital, so a hospital with very many lines is one row per product and month.
    Micro-regions are told apart by their state, as names repeat between states.
    """
    places = municipalities.select("id_municipio", "sigla_uf", F.col("nome_microrregiao").alias("cidade"))
    hospitals = current.where(F.col("cnae_2_primaria").startswith("86")).join(places, "id_municipio").select("cnpj", "sigla_uf", "cidade")
    bought = cleaned_lines(orders).where(
        F.col("ean").isNotNull() & F.col("order_date").isNotNull() & (F.col("quantity") >= 1) & ~F.col("canonical_status").eqNullSafe(CANCELLED)
    )
    per_hospital = bought.groupBy("cnpj", "ean", F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    return per_hospital.join(hospitals, "cnpj").groupBy("sigla_uf", "cidade", "ean", "month").agg(
        F.count(F.lit(1)).alias("hospitals"), F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")
    ).where("hospitals >= 2")


def abc_curve(priced: DataFrame, a_until: float = 0.8, b_until: float = 0.95) -> DataFrame:
    """Each hospital's products by falling spend, in classes A, B and C.

    `priced` holds lines of `orders_at_price_in_force`. A product is in A while the
    products before it hold less than `a_until` of the hospital's spend, then in B
    until `b_until`, then in C.
    """
    products = priced.where(F.col("cnpj").isNotNull() & (F.col("total_price") > 0)).groupBy("cnpj", "ean").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_price").alias("spend")
    )
    order = Window.partitionBy("cnpj").orderBy(F.round("spend", 2).desc(), "ean")
    running = F.sum("spend").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = products.withColumn("position", F.row_number().over(order).cast("long")).withColumn("running", running)
    # The last running sum is the hospital's spend, so the last share is exactly 1.
    shared = ranked.withColumn("cumulative_share", F.col("running") / F.max("running").over(Window.partitionBy("cnpj")))
    before = F.coalesce(F.lag("cumulative_share").over(Window.partitionBy("cnpj").orderBy("position")), F.lit(0.0))
    return shared.select("cnpj", "ean", "quantity", "spend", "position", "cumulative_share",
                         F.when(before < a_until, "A").when(before < b_until, "B").otherwise("C").alias("abc_class"))


def supply_concentration(priced: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much each ordered substance depends on its largest manufacturer.

    `priced` holds lines of `orders_at_price_in_force` with the `substance` and
    `maker` of their listings.
    """
    bought = (
        priced.where("total_price > 0").groupBy("substance", tax_id_digits(F.col("maker")).alias("maker"), "cnpj").agg(F.sum("total_price").alias("spend"))
    )
    makers = bought.groupBy("substance", "maker").agg(F.sum("spend").alias("spend"), F.count("cnpj").alias("hospitals"))
    largest = F.min_by(F.struct("maker", "spend", "hospitals"), F.struct(-F.col("spend"), F.col("maker")))
    substances = makers.groupBy("substance").agg(F.count(F.lit(1)).alias("makers_bought"), F.sum("spend").alias("spend"), largest.alias("top"))
    hospitals = bought.groupBy("substance").agg(F.count_distinct("cnpj").alias("hospitals"))
    listed = catalog.groupBy("substance").agg(F.count_distinct(tax_id_digits(F.col("cnpj"))).alias("makers_listed"))
    return substances.join(hospitals, "substance").join(listed, "substance").select(
        "substance", "makers_listed", "makers_bought", "hospitals", "spend", F.col("top.maker").alias("top_maker"),
        (F.col("top.spend") / F.col("spend")).alias("top_share"), F.col("top.hospitals").alias("top_maker_hospitals"),
    )


# Reference SQL (DuckDB) stating what these queries return ---------------------

JOINT_PURCHASE_CANDIDATES_SQL = f"""WITH {_q.LINES_CTE}, {_q.CLEANED_LINES_CTE}
SELECT m.sigla_uf, m.nome_microrregiao AS cidade, k.ean, date_trunc('month', k.order_date)::DATE AS month,
  count(DISTINCT k.cnpj) AS hospitals, count(DISTINCT k.seq) AS lines, sum(k.quantity)::BIGINT AS quantity
FROM k JOIN cur c ON c.cnpj = k.cnpj AND c.rn = 1 AND starts_with(c.cnae_2_primaria, '86')
JOIN municipalities m ON m.id_municipio = c.id_municipio
WHERE k.ean IS NOT NULL AND k.order_date IS NOT NULL AND k.quantity >= 1 AND k.canonical_status IS DISTINCT FROM 'Cancelado'
GROUP BY ALL HAVING count(DISTINCT k.cnpj) >= 2"""

ABC_CURVE_SQL = f"""WITH {IN_FORCE_CTE}, p AS (
  SELECT cnpj, ean, sum(quantity)::BIGINT AS quantity, sum(total_price) AS spend FROM in_force
  WHERE total_price > 0 AND cnpj IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER w AS position, sum(spend) OVER (PARTITION BY cnpj) AS total,
    sum(spend) OVER (w ROWS UNBOUNDED PRECEDING) AS running
  FROM p WINDOW w AS (PARTITION BY cnpj ORDER BY round(spend, 2) DESC, ean)
)
SELECT cnpj, ean, quantity, spend, position, running / total AS cumulative_share,
  CASE WHEN position = 1 OR (running - spend) / total < 0.8 THEN 'A' WHEN (running - spend) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r"""

SUPPLY_CONCENTRATION_SQL = f"""WITH {IN_FORCE_CTE}, b AS (
  SELECT substance, regexp_replace(maker, '[^0-9]', '', 'g') AS maker, cnpj, total_price FROM in_force WHERE total_price > 0
), g AS (
  SELECT substance, maker, sum(total_price) AS spend, count(DISTINCT cnpj) AS hospitals FROM b GROUP BY ALL
), m AS (
  SELECT *, row_number() OVER (PARTITION BY substance ORDER BY spend DESC, maker) AS rn FROM g
), makers AS (
  SELECT substance, count(DISTINCT regexp_replace(cnpj, '[^0-9]', '', 'g')) AS makers FROM catalog GROUP BY 1
), s AS (
  SELECT substance, count(DISTINCT maker) AS makers, count(DISTINCT cnpj) AS hospitals, sum(total_price) AS spend FROM b GROUP BY 1
)
SELECT s.substance, l.makers AS makers_listed, s.makers AS makers_bought, s.hospitals, s.spend, m.maker AS top_maker,
  m.spend / s.spend AS top_share, m.hospitals AS top_maker_hospitals
FROM s JOIN m ON m.substance = s.substance AND m.rn = 1 JOIN makers l ON l.substance = s.substance"""
