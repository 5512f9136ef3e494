"""Spend and volume reports over the order feed and the priced orders.

Every report is a single grouped aggregation (partial aggregation before the
shuffle, final after it), so a hot key such as the largest hospital costs one
pre-aggregated row per map task, never a skewed partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.functions import (
    company_root,
    is_cancelled_loose,
    regional_rate,
    tax_id_digits,
)
from medbuy.functions.text import strip_spaces
from medbuy.operators import _sql as _q
from medbuy.operators.orders import distinct_lines
from medbuy.schemas import (
    ANNUAL_ADJUSTMENT_RATES,
    CANCELLED,
    CANONICAL_STATUSES,
    REGIONAL_TAX_RATES,
)


def _count():
    return F.count(F.lit(1))


def _month(c: str = "order_date"):
    return F.trunc(F.col(c), "month")


def _spend():
    # sum() skips nulls and is null when every value is null.
    return F.sum("total_price")


def spend_by_region_month(priced: DataFrame) -> DataFrame:
    """Rows, units, spend and priced rows per (regiao, month of order date)."""
    return priced.groupBy("regiao", _month().alias("month")).agg(
        _count().alias("rows"),
        F.sum("quantity").alias("quantity"),
        _spend().alias("spend"),
        F.count("total_price").alias("priced_rows"),
    )


def hospital_price_dispersion(priced: DataFrame) -> DataFrame:
    """How far apart the prices are that hospitals pay for one barcode in one month.

    A hospital's price is the mean over its rows, so each hospital counts once
    however much it orders. Cancelled rows and unknown hospitals are left out.
    """
    paid = priced.where(F.col("ean").isNotNull() & F.col("unit_price").isNotNull()
                        & F.col("razao_social").isNotNull() & (F.col("status") != CANCELLED))
    per_hospital = paid.groupBy("ean", _month().alias("month"), "cnpj").agg(F.avg("unit_price").alias("price"))
    return per_hospital.groupBy("ean", "month").agg(
        _count().alias("hospitals"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    ).where(F.col("hospitals") >= 2).withColumn(
        "spread", F.when(F.col("min_price") > 0, F.col("max_price") / F.col("min_price")))


def spend_by_hospital(line_sums: DataFrame) -> DataFrame:
    """Lines, rows, units, spend and cancelled lines per buyer tax id, from `priced_line_sums`."""
    return line_sums.groupBy("cnpj").agg(
        _count().alias("lines"),
        F.sum("rows").alias("rows"),
        F.sum("quantity").alias("quantity"),
        _spend().alias("spend"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_lines"),
    )


def spend_by_product(line_sums: DataFrame) -> DataFrame:
    """Lines, units, spend and mean unit price per barcode as ordered, from `priced_line_sums`."""
    return line_sums.groupBy("ean").agg(
        _count().alias("lines"),
        F.sum("quantity").alias("quantity"),
        _spend().alias("spend"),
        F.try_divide(F.sum("unit_price"), F.sum("priced_rows")).alias("avg_unit_price"),
    )


def spend_by_therapeutic_class(priced: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows, units and spend per therapeutic class, joined by barcode.

    A barcode with several classes counts toward each; rows whose barcode has
    no catalog class go to the null class.
    """
    classes = catalog.select(F.col("ean").alias("c_ean"), "therapeutic_class") \
        .where(F.col("therapeutic_class").isNotNull()).distinct()
    joined = priced.join(classes, priced.ean == classes.c_ean, "left")
    return joined.groupBy("therapeutic_class").agg(
        _count().alias("rows"), F.sum("quantity").alias("quantity"), _spend().alias("spend")
    )


def spend_by_laboratory(line_sums: DataFrame, catalog: DataFrame, labs: DataFrame) -> DataFrame:
    """Spend per manufacturer of the ordered barcode, named from the laboratory registry.

    `line_sums` comes from `priced_line_sums` and `labs` is the unmasked
    laboratory registry. Only rows with a total count; a row counts once for
    each distinct maker of its barcode. Lines are summed per barcode before
    they meet its makers.
    """
    makers = catalog.select(F.col("ean").alias("c_ean"), "cnpj_digits").distinct()
    # A cancelled line's rows all have a total, even those without a price.
    counted = F.when(F.col("status") == CANCELLED, F.col("rows")).otherwise(F.col("priced_rows"))
    rows = line_sums.where(F.col("total_price").isNotNull()).groupBy("ean").agg(
        _count().alias("lines"), F.sum(F.col("ordered") * counted).alias("quantity"),
        _spend().alias("total_price"),
    )
    joined = rows.join(makers, rows.ean == makers.c_ean, "inner")
    per_maker = joined.groupBy("cnpj_digits").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("spend"),
    )
    names = labs.groupBy("cnpj").agg(F.min("razao_social").alias("laboratory"))
    return per_maker.join(names, per_maker.cnpj_digits == names.cnpj, "left").select(
        "cnpj_digits", "laboratory", "lines", "quantity", "spend"
    )


def spend_by_state_strategy(priced: DataFrame) -> DataFrame:
    """Rows, spend and mean unit price per (sigla_uf, strategy), with each pair's share of its state."""
    grouped = priced.groupBy("sigla_uf", "strategy").agg(
        _count().alias("rows"), _spend().alias("spend"), F.avg("unit_price").alias("avg_unit_price")
    )
    # The grouped result has one row per state and strategy, so this window
    # runs over a handful of rows per state.
    state_total = F.sum("spend").over(Window.partitionBy("sigla_uf"))
    share = F.when(state_total != 0, F.col("spend") / state_total)
    return grouped.withColumn("spend_share", share)


def status_summary(orders: DataFrame) -> DataFrame:
    """Lines and units per raw status text, flagging the canonical spellings."""
    return (
        distinct_lines(orders)
        .groupBy("status")
        .agg(_count().alias("lines"), F.sum("quantity").alias("quantity"))
        .withColumn("canonical", F.coalesce(F.col("status").isin(CANONICAL_STATUSES), F.lit(False)))
    )


def status_normalization(orders: DataFrame) -> DataFrame:
    """Each raw status text with its canonical spelling (null when unmappable) and line count."""
    from medbuy.functions import canonical_status

    return (
        distinct_lines(orders)
        .groupBy("status")
        .agg(_count().alias("lines"))
        .select("status", canonical_status(F.col("status")).alias("canonical_status"), "lines")
    )


def unmapped_statuses(normalized: DataFrame) -> DataFrame:
    """Status texts that map to no canonical status."""
    return normalized.where(F.col("canonical_status").isNull())


def cancellation_rate_by_hospital(orders: DataFrame) -> DataFrame:
    """Lines, cancelled lines and cancellation rate per buyer, ids reduced to digits."""
    lines = distinct_lines(orders).where(F.col("cnpj").isNotNull())
    return (
        lines.groupBy(tax_id_digits(F.col("cnpj")).alias("cnpj_digits"))
        .agg(
            _count().alias("lines"),
            F.count_if(is_cancelled_loose(F.col("status"))).alias("cancelled"),
        )
        .withColumn("rate", F.col("cancelled") / F.col("lines"))
    )


def _top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first k rows by `order` with rank 1..k.

    The sort keeps only k rows per task before the single merge
    (TakeOrderedAndProject), so the final step handles k x tasks rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def top_hospitals_by_spend(line_sums: DataFrame, k: int = 10) -> DataFrame:
    """The k buyers with the largest spend, ties by tax id, from `priced_line_sums`.

    Spend is summed per name first: a smallest text needs sorted rows, and so
    there are few of them.
    """
    spend = (
        line_sums.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj", "razao_social")
        .agg(_spend().alias("total_price"))
        .groupBy("cnpj")
        .agg(_spend().alias("spend"), F.min("razao_social").alias("razao_social"))
        .where(F.col("spend").isNotNull())
    )
    ranked = _top_k(spend, k, [F.col("spend").desc(), F.col("cnpj").asc()])
    return ranked.select("rank", "cnpj", "razao_social", "spend")


def top_products_by_quantity(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k barcodes with the most units in the raw feed, ties by barcode."""
    lines = distinct_lines(orders).where(F.col("ean").isNotNull() & F.col("quantity").isNotNull())
    totals = lines.groupBy("ean").agg(F.sum("quantity").alias("quantity"), _count().alias("lines"))
    ranked = _top_k(totals, k, [F.col("quantity").desc(), F.col("ean").asc()])
    return ranked.select("rank", "ean", "quantity", "lines")


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Lines, distinct buyers, units and cancelled lines per month of order date."""
    lines = distinct_lines(orders).where(F.col("order_date").isNotNull())
    return lines.groupBy(_month().alias("month")).agg(
        _count().alias("lines"),
        F.count_distinct("cnpj").alias("hospitals"),
        F.sum("quantity").alias("quantity"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
    )


def _billed(priced: DataFrame) -> DataFrame:
    return priced.where(F.col("total_price").isNotNull() & ~F.col("status").eqNullSafe(F.lit(CANCELLED)))


def annual_adjustment_impact(
    priced: DataFrame, annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES
) -> DataFrame:
    """Per order year: spend, spend without the annual adjustment, and the difference."""
    from medbuy.functions import annual_rate

    year = F.year("order_date")
    rows = _billed(priced).withColumn("a", annual_rate(year, annual_rates))
    out = rows.groupBy(year.alias("year")).agg(
        _count().alias("rows"),
        F.sum("total_price").alias("spend"),
        F.sum(F.col("total_price") / (F.lit(1.0) + F.col("a"))).alias("unadjusted"),
    )
    return out.select("year", "rows", "spend", "unadjusted", (F.col("spend") - F.col("unadjusted")).alias("added"))


def regional_tax_burden(priced: DataFrame, rates: Mapping[str, float] = REGIONAL_TAX_RATES) -> DataFrame:
    """Per region: billed spend and the sales tax included in it."""
    r = regional_rate(F.col("regiao"), rates)
    rows = _billed(priced).withColumn("r", r)
    return rows.groupBy("regiao").agg(
        F.first("r").alias("rate"),
        F.sum("total_price").alias("spend"),
        F.sum(F.col("total_price") * F.col("r") / (F.lit(1.0) + F.col("r"))).alias("tax"),
    )


def contract_vs_spot_price(priced: DataFrame) -> DataFrame:
    """Mean unit price per barcode under contract and spot buying, and their ratio."""
    rows = priced.where(F.col("unit_price").isNotNull() & F.col("ean").isNotNull())
    contract = F.col("strategy") == "Contrato"
    spot = F.col("strategy") == "Spot"
    out = rows.groupBy("ean").agg(
        F.count_if(contract).alias("contract_rows"),
        F.count_if(spot).alias("spot_rows"),
        F.avg(F.when(contract, F.col("unit_price"))).alias("contract_price"),
        F.avg(F.when(spot, F.col("unit_price"))).alias("spot_price"),
    )
    return out.withColumn("ratio", F.col("contract_price") / F.col("spot_price"))


def cumulative_hospital_spend(priced: DataFrame) -> DataFrame:
    """Daily spend per buyer and its running total over the buyer's days.

    The running total is a window over daily totals (at most one row per buyer
    and day), not over raw lines.
    """
    daily = (
        priced.where(F.col("cnpj").isNotNull() & F.col("order_date").isNotNull() & F.col("total_price").isNotNull())
        .groupBy("cnpj", "order_date")
        .agg(F.sum("total_price").alias("day_spend"))
    )
    w = Window.partitionBy("cnpj").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_spend", F.sum("day_spend").over(w))


def hospital_monthly_rank(priced: DataFrame) -> DataFrame:
    """Monthly spend per buyer ranked within its region and month (ties share a rank)."""
    monthly = (
        priced.where(
            F.col("cnpj").isNotNull() & F.col("regiao").isNotNull()
            & F.col("order_date").isNotNull() & F.col("total_price").isNotNull()
        )
        .groupBy("regiao", _month().alias("month"), "cnpj")
        .agg(F.sum("total_price").alias("spend"))
    )
    w = Window.partitionBy("regiao", "month").orderBy(F.col("spend").desc())
    return monthly.withColumn("rank", F.rank().over(w).cast("long"))


def hospital_only_product_orders(orders: DataFrame, sheet: DataFrame) -> DataFrame:
    """Lines, units and products per buyer among orders of hospital-only products."""
    restricted = sheet.where(F.col("hospital_only") == "Sim").select("ean").where(F.col("ean").isNotNull()).distinct()
    lines = distinct_lines(orders).join(restricted, "ean", "left_semi")
    return lines.groupBy("cnpj").agg(
        _count().alias("lines"), F.sum("quantity").alias("quantity"), F.count_distinct("ean").alias("products")
    )


def substance_price_stats(catalog: DataFrame) -> DataFrame:
    """Per substance: catalog rows, distinct products and the spread of mean prices."""
    return catalog.groupBy("substance").agg(
        _count().alias("rows"),
        F.count_distinct("ggrem_code").alias("products"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.avg("avg_price").alias("mean_price"),
    )


def bracket_price_spread(catalog: DataFrame) -> DataFrame:
    """Per catalog row: the rise of the consumer ceiling from the 17% to the 22% bracket."""
    spread = F.col("pmc_22") - F.col("pmc_17")
    return catalog.select(
        "src_file", "src_row", "ean", "sheet_date", "pmc_17", "pmc_22",
        spread.alias("spread"),
        F.when(F.col("pmc_17") != 0, spread / F.col("pmc_17")).alias("spread_pct"),
    )


def repeated_catalog_eans(catalog: DataFrame) -> DataFrame:
    """Barcodes carried by two or more catalog rows (null counts as one value)."""
    return (
        catalog.groupBy("ean")
        .agg(
            _count().alias("rows"),
            F.count_distinct("ggrem_code").alias("products"),
            F.count_distinct("sheet_date").alias("sheets"),
            F.min("avg_price").alias("min_avg_price"),
            F.max("avg_price").alias("max_avg_price"),
        )
        .where(F.col("rows") >= 2)
    )


def therapeutic_classes(catalog: DataFrame) -> DataFrame:
    """Distinct (class code, class name) pairs with catalog rows and distinct products."""
    return catalog.groupBy("therapeutic_class_id", "therapeutic_class").agg(
        _count().alias("rows"), F.count_distinct("ggrem_code").alias("products")
    )


def priced_fanout(priced: DataFrame, orders: DataFrame, hospitals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines that became several priced rows, with their hospital and product match counts.

    Match counts come from the dimensions aggregated per key, so each join is
    many-to-one and cannot fan out again. Law: rows = hospital x product matches.
    """
    multi = priced.groupBy("seq").agg(_count().alias("rows")).where(F.col("rows") >= 2)
    h = hospitals.groupBy(F.col("cnpj").alias("h_cnpj")).agg(_count().alias("h_n"))
    p = catalog.groupBy(F.col("ean").alias("p_ean")).agg(_count().alias("p_n"))
    lines = distinct_lines(orders).select("seq", "cnpj", "ean").join(multi, "seq")
    lines = lines.join(h, lines.cnpj.eqNullSafe(h.h_cnpj), "left")
    lines = lines.join(p, lines.ean.eqNullSafe(p.p_ean), "left")
    return lines.select(
        "seq", "rows",
        F.coalesce("h_n", F.lit(1)).cast("long").alias("hospital_matches"),
        F.coalesce("p_n", F.lit(1)).cast("long").alias("product_matches"),
    )


def makers_without_registry(sheet: DataFrame, establishments: DataFrame) -> DataFrame:
    """Sheet manufacturer ids that equal no registry tax id, with their sheet rows and name."""
    from medbuy.functions import strip_tax_id_punctuation

    makers = sheet.select(strip_tax_id_punctuation(F.col("cnpj")).alias("cnpj"), "laboratory") \
        .where(F.col("cnpj").isNotNull())
    missing = makers.join(establishments.select("cnpj"), "cnpj", "left_anti")
    return missing.groupBy("cnpj").agg(
        F.min("laboratory").alias("laboratory"), _count().alias("sheet_rows")
    ).select("cnpj", "laboratory", "sheet_rows")


def untaxed_order_rows(priced: DataFrame, rates: Mapping[str, float] = REGIONAL_TAX_RATES) -> DataFrame:
    """Priced rows per region outside the tax table (null and misspelled regions)."""
    known = F.col("regiao").isin(list(rates))
    rows = priced.where(F.col("regiao").isNull() | ~known)
    return rows.groupBy("regiao").agg(
        _count().alias("rows"), F.count_distinct("seq").alias("lines"), F.count("unit_price").alias("priced")
    )


def spend_by_company_group(priced: DataFrame) -> DataFrame:
    """Branch count, rows and spend per company, pooling branches by the tax-id root."""
    return priced.groupBy(company_root(F.col("cnpj")).alias("cnpj_root")).agg(
        F.count_distinct("cnpj").alias("establishments"), _count().alias("lines"), _spend().alias("spend")
    )


def late_order_lines(orders: DataFrame, max_days: int = 2) -> DataFrame:
    """Lines that reached us more than `max_days` days after their order day."""
    lines = distinct_lines(orders).where(F.col("order_date").isNotNull())
    late = F.datediff(F.to_date(F.col("received_at")), F.col("order_date")).cast("long")
    return lines.select("seq", "order_date", "received_at", late.alias("lateness_days")) \
        .where(F.col("lateness_days") > max_days)


def arrival_rate_by_hour(orders: DataFrame, max_days: int = 2) -> DataFrame:
    """Lines received per hour and how many of them were already late."""
    lines = distinct_lines(orders)
    late = F.datediff(F.to_date(F.col("received_at")), F.col("order_date")) > max_days
    at = F.col("received_at")  # wall-clock time: built from its parts, the hour stays free of the session's zone
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    return lines.groupBy(hour.alias("hour")).agg(
        _count().alias("lines"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines")
    )


def distinct_buyers_per_product_approx(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct buyers per (barcode, month), within about one percent.

    The sketches hold 2**`precision` cells at most and stay small while a group
    has few buyers, as most have. Barcodes are stripped and buyers reduced to
    their digits. Repeated lines cannot change a distinct count, so the feed is
    not deduplicated first.
    """
    lines = orders.where(F.col("ean").isNotNull() & F.col("cnpj").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy(strip_spaces(F.col("ean")).alias("ean"), _month().alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(tax_id_digits(F.col("cnpj")), precision)).cast("double").alias("buyers")
    )


# Reference SQL (DuckDB) stating what the reports return -----------------------

_P = f"WITH {_q.PRICED_CTE}"

SPEND_BY_REGION_MONTH_SQL = f"""{_P}
SELECT regiao, date_trunc('month', order_date)::DATE AS month, count(*) AS rows, sum(quantity)::BIGINT AS quantity,
  sum(total_price) AS spend, count(total_price) AS priced_rows
FROM priced GROUP BY 1, 2"""

SPEND_BY_HOSPITAL_SQL = f"""{_P}
SELECT cnpj, count(DISTINCT seq) AS lines, count(*) AS rows, sum(quantity)::BIGINT AS quantity,
  sum(total_price) AS spend, count(DISTINCT CASE WHEN status = 'Cancelado' THEN seq END) AS cancelled_lines
FROM priced GROUP BY cnpj"""

SPEND_BY_PRODUCT_SQL = f"""{_P}
SELECT ean, count(DISTINCT seq) AS lines, sum(quantity)::BIGINT AS quantity, sum(total_price) AS spend,
  avg(unit_price) AS avg_unit_price
FROM priced GROUP BY ean"""

SPEND_BY_THERAPEUTIC_CLASS_SQL = f"""{_P}, classes AS (
  SELECT DISTINCT ean AS c_ean, therapeutic_class FROM catalog WHERE therapeutic_class IS NOT NULL
)
SELECT therapeutic_class, count(*) AS rows, sum(quantity)::BIGINT AS quantity, sum(total_price) AS spend
FROM priced LEFT JOIN classes ON priced.ean = classes.c_ean GROUP BY therapeutic_class"""

SPEND_BY_LABORATORY_SQL = f"""{_P}, makers AS (SELECT DISTINCT ean AS c_ean, cnpj_digits FROM catalog),
ids AS (SELECT DISTINCT {_q.unpunct('cnpj')} AS cnpj FROM price_sheet),
labs AS (
  SELECT cnpj, min(razao_social) AS laboratory FROM establishments
  WHERE cnpj IN (SELECT cnpj FROM ids WHERE cnpj IS NOT NULL) GROUP BY cnpj
), per AS (
  SELECT cnpj_digits, count(DISTINCT seq) AS lines, sum(quantity)::BIGINT AS quantity, sum(total_price) AS spend
  FROM priced JOIN makers ON priced.ean = makers.c_ean WHERE total_price IS NOT NULL GROUP BY cnpj_digits
)
SELECT per.cnpj_digits, labs.laboratory, lines, quantity, spend
FROM per LEFT JOIN labs ON per.cnpj_digits = labs.cnpj"""

SPEND_BY_STATE_STRATEGY_SQL = f"""{_P}, g AS (
  SELECT sigla_uf, strategy, count(*) AS rows, sum(total_price) AS spend, avg(unit_price) AS avg_unit_price
  FROM priced GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(spend) OVER (PARTITION BY sigla_uf) <> 0
  THEN spend / sum(spend) OVER (PARTITION BY sigla_uf) END AS spend_share FROM g"""

STATUS_SUMMARY_SQL = f"""WITH {_q.LINES_CTE}
SELECT status, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
  coalesce(status IN ('Aceito', 'Pendente de Aceite', 'Em Aprovação', 'Cancelado'), false) AS canonical
FROM lines GROUP BY status"""

CANCELLATION_RATE_BY_HOSPITAL_SQL = f"""WITH {_q.LINES_CTE}
SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj_digits, count(*) AS lines,
  count(*) FILTER (WHERE lower(nfc_normalize({_q.strip('status')})) = 'cancelado') AS cancelled,
  count(*) FILTER (WHERE lower(nfc_normalize({_q.strip('status')})) = 'cancelado') / count(*) AS rate
FROM lines WHERE cnpj IS NOT NULL GROUP BY 1"""

TOP_HOSPITALS_BY_SPEND_SQL = f"""{_P}, s AS (
  SELECT cnpj, min(razao_social) AS razao_social, sum(total_price) AS spend FROM priced
  WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING sum(total_price) IS NOT NULL
)
SELECT row_number() OVER (ORDER BY spend DESC, cnpj) AS rank, cnpj, razao_social, spend
FROM s ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""WITH {_q.LINES_CTE}, s AS (
  SELECT ean, sum(quantity)::BIGINT AS quantity, count(*) AS lines FROM lines
  WHERE ean IS NOT NULL AND quantity IS NOT NULL GROUP BY ean
)
SELECT row_number() OVER (ORDER BY quantity DESC, ean) AS rank, ean, quantity, lines
FROM s ORDER BY rank LIMIT 20"""

MONTHLY_ORDER_VOLUME_SQL = f"""WITH {_q.LINES_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS lines, count(DISTINCT cnpj) AS hospitals,
  sum(quantity)::BIGINT AS quantity, count(*) FILTER (WHERE status = 'Cancelado') AS cancelled
FROM lines WHERE order_date IS NOT NULL GROUP BY 1"""

ANNUAL_ADJUSTMENT_IMPACT_SQL = f"""{_P}, b AS (
  SELECT * FROM priced WHERE total_price IS NOT NULL AND status IS DISTINCT FROM 'Cancelado'
)
SELECT year(order_date)::INT AS year, count(*) AS rows, sum(total_price) AS spend,
  sum(total_price / (1 + {_q.annual_rate('order_date')})) AS unadjusted,
  sum(total_price) - sum(total_price / (1 + {_q.annual_rate('order_date')})) AS added
FROM b GROUP BY 1"""

REGIONAL_TAX_BURDEN_SQL = f"""{_P}, b AS (
  SELECT *, {_q.regional_rate('regiao')} AS r FROM priced
  WHERE total_price IS NOT NULL AND status IS DISTINCT FROM 'Cancelado'
)
SELECT regiao, min(r) AS rate, sum(total_price) AS spend, sum(total_price * r / (1 + r)) AS tax
FROM b GROUP BY regiao"""

CONTRACT_VS_SPOT_PRICE_SQL = f"""{_P}, g AS (
  SELECT ean, count(*) FILTER (WHERE strategy = 'Contrato') AS contract_rows,
    count(*) FILTER (WHERE strategy = 'Spot') AS spot_rows,
    avg(unit_price) FILTER (WHERE strategy = 'Contrato') AS contract_price,
    avg(unit_price) FILTER (WHERE strategy = 'Spot') AS spot_price
  FROM priced WHERE unit_price IS NOT NULL AND ean IS NOT NULL GROUP BY ean
)
SELECT *, contract_price / spot_price AS ratio FROM g"""

CUMULATIVE_HOSPITAL_SPEND_SQL = f"""{_P}, d AS (
  SELECT cnpj, order_date, sum(total_price) AS day_spend FROM priced
  WHERE cnpj IS NOT NULL AND order_date IS NOT NULL AND total_price IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(day_spend) OVER (PARTITION BY cnpj ORDER BY order_date) AS cumulative_spend FROM d"""

HOSPITAL_MONTHLY_RANK_SQL = f"""{_P}, m AS (
  SELECT regiao, date_trunc('month', order_date)::DATE AS month, cnpj, sum(total_price) AS spend FROM priced
  WHERE cnpj IS NOT NULL AND regiao IS NOT NULL AND order_date IS NOT NULL AND total_price IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY regiao, month ORDER BY spend DESC) AS rank FROM m"""

HOSPITAL_ONLY_PRODUCT_ORDERS_SQL = f"""WITH {_q.LINES_CTE}, r AS (
  SELECT DISTINCT ean FROM price_sheet WHERE hospital_only = 'Sim' AND ean IS NOT NULL
)
SELECT cnpj, count(*) AS lines, sum(quantity)::BIGINT AS quantity, count(DISTINCT ean) AS products
FROM lines WHERE ean IN (SELECT ean FROM r) GROUP BY cnpj"""

SUBSTANCE_PRICE_STATS_SQL = f"""WITH {_q.CATALOG_CTE}
SELECT substance, count(*) AS rows, count(DISTINCT ggrem_code) AS products, min(avg_price) AS min_price,
  max(avg_price) AS max_price, avg(avg_price) AS mean_price
FROM catalog GROUP BY substance"""

BRACKET_PRICE_SPREAD_SQL = f"""WITH {_q.CATALOG_CTE}
SELECT src_file, src_row, ean, sheet_date, pmc_17, pmc_22, pmc_22 - pmc_17 AS spread,
  CASE WHEN pmc_17 <> 0 THEN (pmc_22 - pmc_17) / pmc_17 END AS spread_pct
FROM catalog"""

REPEATED_CATALOG_EANS_SQL = f"""WITH {_q.CATALOG_CTE}
SELECT ean, count(*) AS rows, count(DISTINCT ggrem_code) AS products, count(DISTINCT sheet_date) AS sheets,
  min(avg_price) AS min_avg_price, max(avg_price) AS max_avg_price
FROM catalog GROUP BY ean HAVING count(*) >= 2"""

THERAPEUTIC_CLASSES_SQL = f"""WITH {_q.CATALOG_CTE}
SELECT therapeutic_class_id, therapeutic_class, count(*) AS rows, count(DISTINCT ggrem_code) AS products
FROM catalog GROUP BY 1, 2"""

PRICED_FANOUT_SQL = f"""{_P}, m AS (SELECT seq, count(*) AS rows FROM priced GROUP BY seq HAVING count(*) >= 2)
SELECT m.seq, m.rows,
  greatest(1, (SELECT count(*) FROM hospital_tuples h WHERE h.cnpj IS NOT DISTINCT FROM l.cnpj)) AS hospital_matches,
  greatest(1, (SELECT count(*) FROM catalog c WHERE c.ean IS NOT DISTINCT FROM l.ean)) AS product_matches
FROM m JOIN lines l USING (seq)"""

MAKERS_WITHOUT_REGISTRY_SQL = f"""WITH m AS (SELECT {_q.unpunct('cnpj')} AS cnpj, laboratory FROM price_sheet)
SELECT cnpj, min(laboratory) AS laboratory, count(*) AS sheet_rows FROM m
WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM establishments WHERE cnpj IS NOT NULL)
GROUP BY cnpj"""

UNTAXED_ORDER_ROWS_SQL = f"""{_P}
SELECT regiao, count(*) AS rows, count(DISTINCT seq) AS lines, count(unit_price) AS priced FROM priced
WHERE regiao IS NULL OR regiao NOT IN ('Sul', 'Nordeste', 'Sudeste', 'Norte', 'Centro-Oeste')
GROUP BY regiao"""

SPEND_BY_COMPANY_GROUP_SQL = f"""{_P}, r AS (
  SELECT *, CASE WHEN length(regexp_replace(cnpj, '[^0-9]', '', 'g')) >= 8
    THEN left(regexp_replace(cnpj, '[^0-9]', '', 'g'), 8) END AS cnpj_root FROM priced
)
SELECT cnpj_root, count(DISTINCT cnpj) AS establishments, count(*) AS lines, sum(total_price) AS spend
FROM r GROUP BY cnpj_root"""

LATE_ORDER_LINES_SQL = f"""WITH {_q.LINES_CTE}
SELECT seq, order_date, received_at, (received_at::DATE - order_date)::BIGINT AS lateness_days
FROM lines WHERE order_date IS NOT NULL AND (received_at::DATE - order_date) > 2"""

ARRIVAL_RATE_BY_HOUR_SQL = f"""WITH {_q.LINES_CTE}
SELECT date_trunc('hour', received_at) AS hour, count(*) AS lines,
  count(*) FILTER (WHERE (received_at::DATE - order_date) > 2) AS late_lines
FROM lines GROUP BY 1"""

STATUS_NORMALIZATION_SQL = f"""WITH lines AS (SELECT DISTINCT * FROM purchase_orders),
s AS (SELECT status, lower(nfc_normalize({_q.strip('status')})) AS f, count(*) AS lines FROM lines GROUP BY status)
SELECT status, CASE f WHEN 'aceito' THEN 'Aceito' WHEN 'pendente de aceite' THEN 'Pendente de Aceite'
  WHEN 'em aprovação' THEN 'Em Aprovação' WHEN 'cancelado' THEN 'Cancelado' END AS canonical_status, lines
FROM s"""

HOSPITAL_PRICE_DISPERSION_SQL = f"""WITH {_q.PRICED_CTE}, per_hospital AS (
  SELECT ean, date_trunc('month', order_date)::DATE AS month, cnpj, avg(unit_price) AS price FROM priced
  WHERE ean IS NOT NULL AND unit_price IS NOT NULL AND razao_social IS NOT NULL AND status <> 'Cancelado'
  GROUP BY ALL
)
SELECT ean, month, count(*) AS hospitals, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
  CASE WHEN min(price) > 0 THEN max(price) / min(price) END AS spread
FROM per_hospital GROUP BY ean, month HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "hospital_price_dispersion": HOSPITAL_PRICE_DISPERSION_SQL,
    "status_normalization": STATUS_NORMALIZATION_SQL,
    "spend_by_region_month": SPEND_BY_REGION_MONTH_SQL,
    "spend_by_hospital": SPEND_BY_HOSPITAL_SQL,
    "spend_by_product": SPEND_BY_PRODUCT_SQL,
    "spend_by_therapeutic_class": SPEND_BY_THERAPEUTIC_CLASS_SQL,
    "spend_by_laboratory": SPEND_BY_LABORATORY_SQL,
    "spend_by_state_strategy": SPEND_BY_STATE_STRATEGY_SQL,
    "status_summary": STATUS_SUMMARY_SQL,
    "cancellation_rate_by_hospital": CANCELLATION_RATE_BY_HOSPITAL_SQL,
    "top_hospitals_by_spend": TOP_HOSPITALS_BY_SPEND_SQL,
    "top_products_by_quantity": TOP_PRODUCTS_BY_QUANTITY_SQL,
    "monthly_order_volume": MONTHLY_ORDER_VOLUME_SQL,
    "annual_adjustment_impact": ANNUAL_ADJUSTMENT_IMPACT_SQL,
    "regional_tax_burden": REGIONAL_TAX_BURDEN_SQL,
    "contract_vs_spot_price": CONTRACT_VS_SPOT_PRICE_SQL,
    "cumulative_hospital_spend": CUMULATIVE_HOSPITAL_SPEND_SQL,
    "hospital_monthly_rank": HOSPITAL_MONTHLY_RANK_SQL,
    "hospital_only_product_orders": HOSPITAL_ONLY_PRODUCT_ORDERS_SQL,
    "substance_price_stats": SUBSTANCE_PRICE_STATS_SQL,
    "bracket_price_spread": BRACKET_PRICE_SPREAD_SQL,
    "repeated_catalog_eans": REPEATED_CATALOG_EANS_SQL,
    "therapeutic_classes": THERAPEUTIC_CLASSES_SQL,
    "priced_fanout": PRICED_FANOUT_SQL,
    "makers_without_registry": MAKERS_WITHOUT_REGISTRY_SQL,
    "untaxed_order_rows": UNTAXED_ORDER_ROWS_SQL,
    "spend_by_company_group": SPEND_BY_COMPANY_GROUP_SQL,
    "late_order_lines": LATE_ORDER_LINES_SQL,
    "arrival_rate_by_hour": ARRIVAL_RATE_BY_HOUR_SQL,
}
