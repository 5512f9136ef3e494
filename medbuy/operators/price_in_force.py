"""Orders at the price that was listed on their day, and what changed spend between years."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.functions import barcode, regional_rate
from medbuy.operators import _sql as _q
from medbuy.operators.pricing import cleaned_lines, hospital_regions, line_total
from medbuy.schemas import CANCELLED, REGIONAL_TAX_RATES


def in_force(events: DataFrame, history: DataFrame, key: str, day: str, since: str, ties: list[str]) -> DataFrame:
    """The row of `history` in force for each `key` and `day` of `events`, as (key, day, row).

    That is the key's last row with `since` on or before the day, the greatest
    by `ties` among rows of one day. Keys and days without such a row, or with a
    null, are left out.

    A key's distinct days and its history rows are sorted together, and the last
    history row is carried forward over the days. Events are reduced to distinct
    days before the shuffle, so a key with very many events is a short list too;
    joining the result back on key and day spreads its events over their days.
    """
    asked = events.select(key, F.col(day).alias("_day")).where(F.col(key).isNotNull() & F.col("_day").isNotNull()).distinct()
    listed = history.groupBy(key, F.col(since).alias("_day")).agg(F.max_by(F.struct(*history.columns), F.struct(*ties)).alias("row"))
    marks = listed.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = marks.withColumn("row", F.last("row", ignorenulls=True).over(so_far))
    return carried.where(F.col("_asked") & F.col("row").isNotNull()).select(key, F.col("_day").alias(day), "row")


def orders_at_price_in_force(
    orders: DataFrame,
    current: DataFrame,
    municipalities: DataFrame,
    catalog: DataFrame,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    keep: Mapping[str, str] | None = None,
) -> DataFrame:
    """Price every distinct line from the release in force on its order day.

    `current` is one registry record per tax id; `catalog` holds all listings with
    their `sheet_date` and `ggrem_code`. Later releases carry the raises, so no
    annual adjustment applies, and a new release changes no line ordered before it.
    Lines without a date, or from before the first listing, have no price. `keep`
    names further columns to add, and the catalog columns that they come from.
    """
    keep = keep or {}
    lines = cleaned_lines(orders)
    listings = catalog.select(
        barcode(F.col("ean")).alias("ean"), "sheet_date", "src_file", "src_row", "ggrem_code", "avg_price", *[F.col(c).alias(f"keep_{n}") for n, c in keep.items()]
    ).where(F.col("ean").isNotNull())
    prices = in_force(lines, listings, "ean", "order_date", "sheet_date", ["src_file", "src_row"])
    priced = lines.join(hospital_regions(current, municipalities), "cnpj", "left").join(prices, ["ean", "order_date"], "left")
    price = F.col("row.avg_price") * (F.lit(1.0) + regional_rate(F.col("regiao"), regional_rates))
    return priced.select(
        "seq", "cnpj", "ean", "canonical_status", "quantity", "order_date", "regiao", "row.sheet_date", "row.ggrem_code",
        F.col("row.avg_price").alias("list_price"), price.alias("unit_price"),
        line_total(F.col("canonical_status"), F.col("quantity"), price).alias("total_price"), *[F.col(f"row.keep_{n}").alias(n) for n in keep],
    )


def spend_change_drivers(priced: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """Each hospital's spend in two years, split into a volume and a price index.

    `priced` holds lines of `orders_at_price_in_force`. Only products bought in both
    years can be compared. Their later quantities at earlier prices separate the two
    effects: volume_index x price_index is the ratio of the comparable spends.
    """
    year = F.year("order_date")
    bought = priced.where(
        year.isin(before, after) & F.col("cnpj").isNotNull() & F.col("unit_price").isNotNull() & (F.col("quantity") >= 1)
        & ~F.col("canonical_status").eqNullSafe(CANCELLED)
    )
    sums = [F.sum(F.when(year == y, F.col(c))).alias(f"{name}_{y}") for y in (before, after) for c, name in (("total_price", "spend"), ("quantity", "units"))]
    products = bought.groupBy("cnpj", "ean").agg(*sums)
    old, new = F.col(f"spend_{before}"), F.col(f"spend_{after}")
    both = old.isNotNull() & new.isNotNull()
    repriced = F.col(f"units_{after}") * old / F.col(f"units_{before}")

    def total(value, condition=None):
        return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0.0))

    return products.groupBy("cnpj").agg(
        total(old).alias(f"spend_{before}"), total(new).alias(f"spend_{after}"),
        total(old, both).alias(f"comparable_{before}"), total(new, both).alias(f"comparable_{after}"), total(repriced, both).alias("_repriced"),
    ).select(
        "cnpj", f"spend_{before}", f"spend_{after}", f"comparable_{before}", f"comparable_{after}",
        F.try_divide("_repriced", f"comparable_{before}").alias("volume_index"), F.try_divide(f"comparable_{after}", "_repriced").alias("price_index"),
    )


# Reference SQL (DuckDB) stating what these queries return ---------------------

IN_FORCE_CTE = f"""{_q.CATALOG_CTE}, {_q.LINES_CTE}, {_q.CLEANED_LINES_CTE}, listed AS (
  SELECT k.seq, c.sheet_date, c.ggrem_code, c.avg_price, c.substance, c.cnpj AS maker,
    row_number() OVER (PARTITION BY k.seq ORDER BY c.sheet_date DESC, c.src_file DESC, c.src_row DESC) AS rn
  FROM k JOIN catalog c ON {_q.strip('c.ean')} = k.ean AND c.sheet_date <= k.order_date
  WHERE regexp_full_match(k.ean, '[0-9]{{13}}')
), in_force AS (
  SELECT k.seq, k.cnpj, k.ean, k.canonical_status, k.quantity, k.order_date, h.regiao, l.sheet_date, l.ggrem_code,
    l.avg_price AS list_price, l.avg_price * (1 + {_q.regional_rate('h.regiao')}) AS unit_price,
    CASE WHEN canonical_status = 'Cancelado' THEN 0.0 ELSE quantity * l.avg_price * (1 + {_q.regional_rate('h.regiao')}) END AS total_price,
    l.substance, l.maker
  FROM k LEFT JOIN hosp h ON k.cnpj = h.cnpj LEFT JOIN listed l ON l.seq = k.seq AND l.rn = 1
)"""

ORDERS_AT_PRICE_IN_FORCE_SQL = f"WITH {IN_FORCE_CTE} SELECT * EXCLUDE (substance, maker) FROM in_force"

SPEND_CHANGE_DRIVERS_SQL = f"""WITH {IN_FORCE_CTE}, bought AS (
  SELECT *, year(order_date) AS y FROM in_force
  WHERE year(order_date) IN (2023, 2024) AND cnpj IS NOT NULL AND unit_price IS NOT NULL AND quantity >= 1
    AND canonical_status IS DISTINCT FROM 'Cancelado'
), yearly AS (
  SELECT cnpj, ean, y, sum(total_price) AS spend, sum(quantity) AS units FROM bought GROUP BY ALL
), comparable AS (
  SELECT a.cnpj, sum(a.spend) AS c23, sum(b.spend) AS c24, sum(b.units * a.spend / a.units) AS repriced
  FROM yearly a JOIN yearly b ON a.cnpj = b.cnpj AND a.ean = b.ean AND a.y = 2023 AND b.y = 2024 GROUP BY a.cnpj
)
SELECT y.cnpj, coalesce(sum(spend) FILTER (y = 2023), 0) AS spend_2023, coalesce(sum(spend) FILTER (y = 2024), 0) AS spend_2024,
  coalesce(any_value(c23), 0) AS comparable_2023, coalesce(any_value(c24), 0) AS comparable_2024,
  any_value(CASE WHEN c23 <> 0 THEN repriced / c23 END) AS volume_index, any_value(CASE WHEN repriced <> 0 THEN c24 / repriced END) AS price_index
FROM yearly y LEFT JOIN comparable c ON c.cnpj = y.cnpj GROUP BY y.cnpj"""
