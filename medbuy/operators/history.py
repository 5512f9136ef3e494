"""Price history across sheet releases: per-product changes, a chained index and
the current price table.

A release is one `sheet_date`. The number of releases grows with time, not
with data volume (one per month), so windows over releases run on small
inputs; windows over products are partitioned by product code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.operators import _sql as _q


def release_prices(prices: DataFrame) -> DataFrame:
    """One row per (ggrem_code, sheet_date): the listing with the greatest (src_file, src_row).

    `prices` is the price list; rows without a product code are dropped.
    """
    latest = F.max_by(F.struct("src_file", "src_row", "avg_price"), F.struct("src_file", "src_row"))
    return (
        prices.where(F.col("ggrem_code").isNotNull())
        .groupBy("ggrem_code", "sheet_date")
        .agg(latest.alias("r"))
        .select("ggrem_code", "sheet_date", "r.src_file", "r.src_row", "r.avg_price")
    )


def product_price_history(prices: DataFrame) -> DataFrame:
    """Each product's price per release, with the previous listing and the change in percent."""
    per_release = release_prices(prices)
    w = Window.partitionBy("ggrem_code").orderBy("sheet_date")
    prev_price = F.lag("avg_price").over(w)
    out = per_release.select(
        "ggrem_code", "sheet_date", "avg_price",
        F.lag("sheet_date").over(w).alias("prev_sheet_date"),
        prev_price.alias("prev_avg_price"),
    )
    change = F.when(F.col("prev_avg_price") != 0, F.lit(100.0) * (F.col("avg_price") / F.col("prev_avg_price") - 1))
    return out.withColumn("change_pct", change)


def chained_price_index(prices: DataFrame) -> DataFrame:
    """Chained index over releases: 100 at the first, then times each release's link.

    A link is the geometric mean of price(t) / price(t-1) over products priced
    (positive price) in both t and the previous release; 1 when none are.
    """
    per_release = release_prices(prices).where(F.col("avg_price") > 0).select("ggrem_code", "sheet_date", "avg_price")
    releases = prices.select("sheet_date").where(F.col("sheet_date").isNotNull()).distinct()
    # One row per release: tiny, so a global window is fine here.
    ordered = releases.withColumn("prev_date", F.lag("sheet_date").over(Window.orderBy("sheet_date")))
    cur = per_release.alias("cur").join(ordered.alias("o"), "sheet_date")
    prev = per_release.select(
        "ggrem_code", F.col("sheet_date").alias("prev_date"), F.col("avg_price").alias("prev_price")
    )
    pairs = cur.join(prev, ["ggrem_code", "prev_date"])
    links = pairs.groupBy("sheet_date").agg(
        F.count(F.lit(1)).alias("matched"),
        F.avg(F.log(F.col("avg_price") / F.col("prev_price"))).alias("log_link"),
    )
    out = ordered.join(links, "sheet_date", "left").select(
        "sheet_date",
        F.when(F.col("prev_date").isNull(), F.lit(0)).otherwise(F.coalesce("matched", F.lit(0))).cast("long")
        .alias("matched"),
        F.when(F.col("prev_date").isNull(), F.lit(0.0)).otherwise(F.coalesce("log_link", F.lit(0.0)))
        .alias("log_link"),
    )
    running = F.sum("log_link").over(Window.orderBy("sheet_date").rowsBetween(Window.unboundedPreceding, 0))
    return out.select("sheet_date", "matched", (F.lit(100.0) * F.exp(running)).alias("index"))


def chained_price_index_by_class(prices: DataFrame) -> DataFrame:
    """The chained index of each therapeutic class, for every class and release.

    A product counts for the class it has in the later of two releases. A class
    without products priced in both keeps its index. The missing class is one too.
    """
    newest = F.max_by(F.struct("avg_price", "therapeutic_class"), F.struct("src_file", "src_row"))
    listed = prices.where(F.col("ggrem_code").isNotNull()).groupBy("ggrem_code", "sheet_date").agg(newest.alias("r"))
    priced = listed.where("r.avg_price > 0").select("ggrem_code", "sheet_date", F.col("r.therapeutic_class").alias("class"), F.col("r.avg_price").alias("price"))
    releases = prices.select("sheet_date").where(F.col("sheet_date").isNotNull()).distinct()
    order = Window.orderBy("sheet_date")  # one row per release
    following = releases.withColumn("next_date", F.lead("sheet_date").over(order)).where("next_date is not null")
    before = priced.join(following, "sheet_date").select("ggrem_code", F.col("next_date").alias("sheet_date"), F.col("price").alias("old_price"))
    links = priced.join(before, ["ggrem_code", "sheet_date"]).groupBy(F.col("class").alias("link_class"), F.col("sheet_date").alias("link_date")).agg(
        F.count(F.lit(1)).alias("matched"), F.avg(F.log(F.col("price") / F.col("old_price"))).alias("log_link")
    )
    dates = releases.select(F.array_sort(F.collect_list("sheet_date"))).scalar()
    grid = prices.select("therapeutic_class").distinct().select("therapeutic_class", F.explode(dates).alias("sheet_date"))
    linked = grid.join(links, F.col("therapeutic_class").eqNullSafe(F.col("link_class")) & (F.col("sheet_date") == F.col("link_date")), "left")
    so_far = Window.partitionBy("therapeutic_class").orderBy("sheet_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return linked.select("therapeutic_class", "sheet_date", F.coalesce("matched", F.lit(0)).alias("matched"),
                         (100 * F.exp(F.sum(F.coalesce("log_link", F.lit(0.0))).over(so_far))).alias("index"))


LATEST_COLUMNS = ["sheet_date", "src_file", "src_row", "ean", "product", "presentation", "pmc_17", "avg_price"]


def latest_product_prices(prices: DataFrame) -> DataFrame:
    """One row per product code from its latest listing, with the number of listings."""
    latest = F.max_by(F.struct(*LATEST_COLUMNS), F.struct("sheet_date", "src_file", "src_row"))
    return (
        prices.where(F.col("ggrem_code").isNotNull())
        .groupBy("ggrem_code")
        .agg(latest.alias("r"), F.count(F.lit(1)).alias("listings"))
        .select("ggrem_code", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS], "listings")
    )


PRODUCT_PRICE_HISTORY_SQL = f"""WITH {_q.PRICE_LIST_CTE}, r AS (
  SELECT ggrem_code, sheet_date, avg_price, row_number() OVER (PARTITION BY ggrem_code, sheet_date
    ORDER BY src_file DESC, src_row DESC) AS rn
  FROM price_list_mean WHERE ggrem_code IS NOT NULL
), p AS (
  SELECT ggrem_code, sheet_date, avg_price,
    lag(sheet_date) OVER (PARTITION BY ggrem_code ORDER BY sheet_date) AS prev_sheet_date,
    lag(avg_price) OVER (PARTITION BY ggrem_code ORDER BY sheet_date) AS prev_avg_price
  FROM r WHERE rn = 1
)
SELECT *, CASE WHEN prev_avg_price <> 0 THEN 100 * (avg_price / prev_avg_price - 1) END AS change_pct FROM p"""

CHAINED_PRICE_INDEX_SQL = f"""WITH {_q.PRICE_LIST_CTE}, r AS (
  SELECT ggrem_code, sheet_date, avg_price, row_number() OVER (PARTITION BY ggrem_code, sheet_date
    ORDER BY src_file DESC, src_row DESC) AS rn
  FROM price_list_mean WHERE ggrem_code IS NOT NULL
), p AS (SELECT * FROM r WHERE rn = 1 AND avg_price > 0),
rel AS (
  SELECT sheet_date, lag(sheet_date) OVER (ORDER BY sheet_date) AS prev_date
  FROM (SELECT DISTINCT sheet_date FROM price_sheet WHERE sheet_date IS NOT NULL)
), l AS (
  SELECT rel.sheet_date, count(c.ggrem_code) AS matched, coalesce(avg(ln(c.avg_price / q.avg_price)), 0) AS lg
  FROM rel LEFT JOIN p c ON c.sheet_date = rel.sheet_date
  LEFT JOIN p q ON q.ggrem_code = c.ggrem_code AND q.sheet_date = rel.prev_date
  WHERE rel.prev_date IS NULL OR q.ggrem_code IS NOT NULL OR c.ggrem_code IS NULL
  GROUP BY rel.sheet_date
)
SELECT rel.sheet_date, coalesce(CASE WHEN rel.prev_date IS NULL THEN 0 ELSE l.matched END, 0) AS matched,
  100 * exp(sum(CASE WHEN rel.prev_date IS NULL THEN 0 ELSE coalesce(l.lg, 0) END)
    OVER (ORDER BY rel.sheet_date)) AS index
FROM rel LEFT JOIN l USING (sheet_date)"""

CHAINED_PRICE_INDEX_BY_CLASS_SQL = f"""WITH {_q.PRICE_LIST_CTE}, r AS (
  SELECT ggrem_code, sheet_date, avg_price, therapeutic_class, row_number() OVER (PARTITION BY ggrem_code, sheet_date
    ORDER BY src_file DESC, src_row DESC) AS rn
  FROM price_list_mean WHERE ggrem_code IS NOT NULL
), p AS (SELECT * FROM r WHERE rn = 1 AND avg_price > 0), rel AS (
  SELECT sheet_date, lag(sheet_date) OVER (ORDER BY sheet_date) AS prev_date FROM (SELECT DISTINCT sheet_date FROM price_sheet)
), l AS (
  SELECT c.therapeutic_class, c.sheet_date, count(*) AS matched, avg(ln(c.avg_price / q.avg_price)) AS lg
  FROM rel JOIN p c ON c.sheet_date = rel.sheet_date JOIN p q ON q.ggrem_code = c.ggrem_code AND q.sheet_date = rel.prev_date GROUP BY ALL
)
SELECT k.therapeutic_class, rel.sheet_date, coalesce(l.matched, 0) AS matched,
  100 * exp(sum(coalesce(l.lg, 0)) OVER (PARTITION BY k.therapeutic_class ORDER BY rel.sheet_date)) AS index
FROM (SELECT DISTINCT therapeutic_class FROM price_list) k CROSS JOIN rel
LEFT JOIN l ON l.therapeutic_class IS NOT DISTINCT FROM k.therapeutic_class AND l.sheet_date = rel.sheet_date"""

LATEST_PRODUCT_PRICES_SQL = f"""WITH {_q.PRICE_LIST_CTE}, r AS (
  SELECT *, row_number() OVER (PARTITION BY ggrem_code ORDER BY sheet_date DESC, src_file DESC, src_row DESC) AS rn,
    count(*) OVER (PARTITION BY ggrem_code) AS listings
  FROM price_list_mean WHERE ggrem_code IS NOT NULL
)
SELECT ggrem_code, sheet_date, src_file, src_row, ean, product, presentation, pmc_17, avg_price, listings
FROM r WHERE rn = 1"""
