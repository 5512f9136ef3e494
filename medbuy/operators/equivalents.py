"""Savings from buying the cheapest product of the same substance, dose and form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.functions import is_cancelled_loose, strip_spaces
from medbuy.operators import _sql as _q

_PACK = r"(?s)^(.*) X ([0-9]+)\z"


def packs(products: DataFrame) -> DataFrame:
    """Products whose presentation ends in ' X ' and a pack size above 0, as (ean, substance, form, pack_size, avg_price).

    `form` is the presentation before the pack size: dose, form and container.
    """
    size = F.regexp_extract("presentation", _PACK, 2).try_cast("long")
    return products.select("ean", "substance", F.regexp_extract("presentation", _PACK, 1).alias("form"), size.alias("pack_size"), "avg_price").where("pack_size > 0")


def cheapest_equivalents(orders: DataFrame, products: DataFrame) -> DataFrame:
    """What each ordered product cost, and what its units would cost as the cheapest equivalent.

    `products` has one row per barcode, with its presentation. Products with the same
    substance and form are equivalent and are compared by price per piece, ties to the
    smallest barcode. Only the cheapest member of a group is kept, so no pairs are
    built. Cancelled lines and taxes are left out.
    """
    sized = packs(products)
    groups = sized.groupBy("substance", "form").agg(
        F.min(F.struct((F.col("avg_price") / F.col("pack_size")).alias("piece_price"), "ean")).alias("cheapest"), (F.count(F.lit(1)) - 1).alias("equivalents")
    ).where("equivalents > 0")
    bought = (
        orders.select("seq", strip_spaces(F.col("ean")).alias("ean"), "quantity", is_cancelled_loose(F.col("status")).alias("cancelled")).distinct()
        .where(F.col("ean").isNotNull() & (F.col("quantity") >= 1) & ~F.col("cancelled"))
        .groupBy("ean").agg(F.sum("quantity").alias("quantity"))
    )
    spend = F.col("quantity") * F.col("avg_price")
    # Dividing and multiplying by the pack size may round a price up by a hair.
    least = F.least(F.col("quantity") * F.col("pack_size") * F.col("cheapest.piece_price"), spend)
    return bought.join(sized, "ean").join(groups, ["substance", "form"]).select(
        "ean", "equivalents", "quantity", spend.alias("spend"), F.col("cheapest.ean").alias("cheapest_ean"), least.alias("cheapest_spend")
    )


# Reference SQL (DuckDB) stating what the query returns ------------------------

CHEAPEST_EQUIVALENTS_SQL = f"""WITH {_q.CATALOG_CTE}, {_q.LINES_CTE}, current AS (
  SELECT *, row_number() OVER (PARTITION BY b ORDER BY sheet_date DESC, src_file DESC, src_row DESC) AS rn
  FROM (SELECT *, {_q.strip('ean')} AS b FROM catalog) WHERE regexp_full_match(b, '[0-9]{{13}}')
), sized AS (
  SELECT b AS ean, substance, avg_price, regexp_extract(presentation, '^(.*) X ([0-9]+)$', 1, 's') AS form,
    TRY_CAST(regexp_extract(presentation, '^(.*) X ([0-9]+)$', 2, 's') AS BIGINT) AS pack
  FROM current WHERE rn = 1
), packs AS (SELECT * FROM sized WHERE pack > 0), bought AS (
  SELECT {_q.strip('ean')} AS ean, sum(quantity)::BIGINT AS quantity FROM lines
  WHERE quantity >= 1 AND lower(nfc_normalize({_q.strip('status')})) <> 'cancelado' GROUP BY 1
), pairs AS (
  SELECT a.ean, a.avg_price, a.pack, b.ean AS other, b.avg_price / b.pack AS piece,
    row_number() OVER (PARTITION BY a.ean ORDER BY b.avg_price / b.pack, b.ean) AS rn, count(*) OVER (PARTITION BY a.ean) - 1 AS equivalents
  FROM packs a JOIN packs b ON a.substance = b.substance AND a.form = b.form
)
SELECT p.ean, equivalents, quantity, quantity * avg_price AS spend, other AS cheapest_ean, quantity * pack * piece AS cheapest_spend
FROM pairs p JOIN bought USING (ean) WHERE rn = 1 AND equivalents > 0"""
