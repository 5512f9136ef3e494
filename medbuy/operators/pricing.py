"""Order enrichment and pricing: the flagship priced-orders job.

Plan shape: the feed is shuffled once on `order_no` to drop redelivered
copies and number repeats, then joined to the hospital registry on the buyer
tax id and to the catalog on the barcode. Both joins are null-safe left
joins that hash the dimension per partition and stream the feed, so the lines
of the hot hospital are never sorted. Lines whose barcode many catalog rows
share, above all those without one, are dealt to several tasks, as each gives a
row per catalog row. Prices are pure column arithmetic, and what the rows of a
line share is computed once a line.

Reports that only sum over these rows take `priced_line_sums` instead: one row
per line, with the sums over the rows that `priced_orders` has for it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.functions import annual_rate, canonical_status, mask_tax_id, regional_rate, strip_spaces, tax_id_digits
from medbuy.operators.joins import left_join_null_safe
from medbuy.operators.orders import distinct_lines, distinct_lines_by_order_no, renumber_repeats
from medbuy.schemas import ANNUAL_ADJUSTMENT_RATES, CANCELLED, ORDER_COLUMNS, REGIONAL_TAX_RATES
from medbuy.operators import _sql as _q

HOSPITAL_FIELDS = ["razao_social", "sigla_uf", "regiao"]
PRICED_COLUMNS = ORDER_COLUMNS + HOSPITAL_FIELDS + ["unit_price", "total_price"]


def attach_hospital(lines: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add the buyer's `razao_social`, `sigla_uf` and `regiao` by exact tax id.

    `hospitals` is the unmasked hospital registry. A null id matches a null
    id; a hospital with k registry tuples gives k rows, so sums over the
    result count those extra rows; a line without a match keeps one row.
    """
    h = hospitals.select(F.col("cnpj").alias("h_cnpj"), *HOSPITAL_FIELDS)
    return left_join_null_safe(lines, h, "cnpj", "h_cnpj")


def attach_price(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog `avg_price` by exact barcode; one row per matching catalog row.

    A null barcode matches a null barcode; a line without a product keeps one
    row with a null price.
    """
    p = catalog.select(F.col("ean").alias("p_ean"), "avg_price")
    return left_join_null_safe(lines, p, "ean", "p_ean", repeated=True)


def rate_factors(
    region, order_date,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
    strict: bool = False,
):
    """(1 + regional rate) and (1 + annual rate): what a mean price is multiplied by."""
    return F.lit(1.0) + regional_rate(region, regional_rates), F.lit(1.0) + annual_rate(F.year(order_date), annual_rates, strict)


def unit_price(
    avg_price, region, order_date,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
    strict: bool = False,
):
    """`avg_price x (1 + regional rate) x (1 + annual rate)`, multiplied in that order."""
    return rated_price(avg_price, *rate_factors(region, order_date, regional_rates, annual_rates, strict))


def rated_price(avg_price, taxed, adjusted):
    """The unit price from a mean price and its two `rate_factors`."""
    # The adjustment comes first: a null on the left would skip the strict check of the year.
    return adjusted * (avg_price * taxed)


def line_total(status, quantity, price):
    """0 for a cancelled line, whatever its price; otherwise quantity x unit price."""
    return F.when(status == F.lit(CANCELLED), F.lit(0.0)).otherwise(quantity * price)


def rated_lines(
    lines: DataFrame,
    hospitals: DataFrame,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
    strict: bool = False,
) -> DataFrame:
    """Distinct lines with their hospital, masked tax id and rate factors `taxed` and `adjusted`.

    This is all that the priced rows of a line share. It is computed before the
    catalog is attached, as one line may match thousands of catalog rows.
    """
    taxed, adjusted = rate_factors(F.col("regiao"), F.col("order_date"), regional_rates, annual_rates, strict)
    return attach_hospital(lines, hospitals).select(
        *[mask_tax_id(F.col(c)).alias(c) if c == "cnpj" else c for c in ORDER_COLUMNS], *HOSPITAL_FIELDS,
        taxed.alias("taxed"), adjusted.alias("adjusted"),
    )


def price_rated(rated: DataFrame, catalog: DataFrame) -> DataFrame:
    """The priced rows of `rated_lines`: one for each matching catalog row."""
    priced = attach_price(rated, catalog).withColumn("unit_price", rated_price(F.col("avg_price"), F.col("taxed"), F.col("adjusted")))
    total = line_total(F.col("status"), F.col("quantity"), F.col("unit_price"))
    return priced.withColumn("total_price", total).select(*PRICED_COLUMNS)


def priced_orders(
    orders: DataFrame,
    hospitals: DataFrame,
    catalog: DataFrame,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
    strict: bool = False,
    first: int | None = None,
) -> DataFrame:
    """Renumber repeated order numbers, attach hospital and product, and price every line.

    `hospitals` is the unmasked hospital registry and `catalog` the product
    catalog. A region outside `regional_rates` pays no tax; a year outside
    `annual_rates` gives a null price, or fails the job when `strict`.
    Neither join deduplicates its dimension, so one line may give several
    rows. The output is unordered and its `cnpj` is masked.

    With `first`, only the lines with that many lowest new order numbers, then
    `seq`, are priced. As every line has a row, the lowest `first` rows are among theirs.
    """
    lines = renumber_repeats(distinct_lines_by_order_no(orders))
    if first is not None:
        lines = lines.orderBy(F.asc_nulls_last("order_no"), F.asc_nulls_last("seq")).limit(first)
    return price_rated(rated_lines(lines, hospitals, regional_rates, annual_rates, strict), catalog)


def priced_line_sums(
    orders: DataFrame,
    hospitals: DataFrame,
    catalog: DataFrame,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
) -> DataFrame:
    """One row per distinct line with the sums over its rows in `priced_orders`.

    A line has a row for each pair of a matching registry tuple and a matching
    catalog row, and its unit prices are the products of both factors. So their
    sum is the product of the sums, and the pairs need not be built. `rows`
    counts all rows of the line and `priced_rows` those with a unit price;
    `quantity`, `unit_price` and `total_price` are sums, null when all values
    are; `ordered` is the line's own quantity and `razao_social` the smallest name.
    """
    return line_sums(distinct_lines_by_order_no(orders), hospitals, catalog, regional_rates, annual_rates)


def line_sums(
    lines: DataFrame,
    hospitals: DataFrame,
    catalog: DataFrame,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
) -> DataFrame:
    """`priced_line_sums` of lines that are distinct already; they may also be a stream."""
    one = F.lit(1)
    buyers = hospitals.groupBy(F.col("cnpj").alias("h_cnpj")).agg(
        F.count(one).alias("tuples"), F.min("razao_social").alias("razao_social"),
        F.sum(one + regional_rate(F.col("regiao"), regional_rates)).alias("taxed"),
    )
    products = catalog.groupBy(F.col("ean").alias("p_ean")).agg(
        F.count(one).alias("listings"), F.count("avg_price").alias("prices"), F.sum("avg_price").alias("avg_price")
    )
    found = left_join_null_safe(left_join_null_safe(lines, buyers, "cnpj", "h_cnpj"), products, "ean", "p_ean")
    tuples = F.coalesce("tuples", one)
    rows = tuples * F.coalesce("listings", one)
    untaxed = one + regional_rate(F.lit(None).cast("string"), regional_rates)
    unit = F.col("avg_price") * F.coalesce("taxed", untaxed) * (one + annual_rate(F.year("order_date"), annual_rates))
    return found.select(
        "seq", mask_tax_id(F.col("cnpj")).alias("cnpj"), "ean", "status", "order_date", "strategy", "razao_social",
        F.col("quantity").alias("ordered"), rows.alias("rows"), F.when(unit.isNotNull(), tuples * F.col("prices")).otherwise(0).alias("priced_rows"),
        (F.col("quantity") * rows).alias("quantity"), unit.alias("unit_price"),
        line_total(F.col("status"), F.col("quantity"), unit).alias("total_price"),
    )


def orders_with_hospital(orders: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Distinct lines with the buyer's name, state and region; order numbers unchanged."""
    return attach_hospital(distinct_lines(orders), hospitals).select(*ORDER_COLUMNS, *HOSPITAL_FIELDS)


def orders_with_price(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct lines with the catalog mean price of every matching catalog row."""
    return attach_price(distinct_lines(orders), catalog).select(*ORDER_COLUMNS, "avg_price")


def lines_without_rate(
    orders: DataFrame, annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES
) -> DataFrame:
    """Count distinct lines whose order year has no adjustment rate (null dates included)."""
    years = [int(y) for y in annual_rates]
    year = F.year("order_date")
    missing = year.isNull() | ~year.isin(years) if years else F.lit(True)
    return distinct_lines(orders).where(missing).agg(F.count(F.lit(1)).alias("lines_without_rate"))


def orders_without_hospital(orders: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Distinct lines whose buyer tax id equals no hospital's id exactly."""
    return (
        distinct_lines(orders)
        .join(hospitals.select("cnpj"), "cnpj", "left_anti")
        .select("seq", "cnpj", "order_date")
    )


def orders_without_product(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct lines whose barcode equals no catalog barcode; null matches null."""
    lines = distinct_lines(orders)
    eans = catalog.select(F.col("ean").alias("c_ean"))
    return lines.join(eans, lines.ean.eqNullSafe(eans.c_ean), "left_anti").select("seq", "ean", "status")


# Reference SQL (DuckDB) stating what the pricing queries return --------------

PRICED_ORDERS_SQL = f"WITH {_q.PRICED_CTE} SELECT * FROM priced"

FIRST_ORDERS_SQL = f"""WITH {_q.PRICED_CTE}
SELECT row_number() OVER (ORDER BY order_no, seq, cnpj NULLS LAST, ean NULLS LAST, status NULLS LAST,
    quantity NULLS LAST, order_date NULLS LAST, strategy NULLS LAST, razao_social NULLS LAST,
    sigla_uf NULLS LAST, regiao NULLS LAST, unit_price NULLS LAST, total_price NULLS LAST) AS rank, *
FROM priced ORDER BY rank LIMIT 5"""

ORDERS_WITH_HOSPITAL_SQL = f"""WITH {_q.HOSPITALS_CTE}, {_q.LINES_CTE}
SELECT l.seq, l.order_no, l.cnpj, l.ean, l.status, l.quantity, l.order_date, l.strategy,
  h.razao_social, h.sigla_uf, h.regiao
FROM lines l LEFT JOIN hospitals h ON l.cnpj IS NOT DISTINCT FROM h.cnpj"""

ORDERS_WITH_PRICE_SQL = f"""WITH {_q.CATALOG_CTE}, {_q.LINES_CTE}
SELECT l.seq, l.order_no, l.cnpj, l.ean, l.status, l.quantity, l.order_date, l.strategy, c.avg_price
FROM lines l LEFT JOIN catalog c ON l.ean IS NOT DISTINCT FROM c.ean"""

ORDERS_WITHOUT_HOSPITAL_SQL = f"""WITH {_q.HOSPITALS_CTE}, {_q.LINES_CTE}
SELECT seq, cnpj, order_date FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM hospital_tuples h WHERE h.cnpj = l.cnpj)"""

ORDERS_WITHOUT_PRODUCT_SQL = f"""WITH {_q.CATALOG_CTE}, {_q.LINES_CTE}
SELECT seq, ean, status FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.ean IS NOT DISTINCT FROM l.ean)"""


def cleaned_lines(orders: DataFrame) -> DataFrame:
    """Distinct lines with the buyer's id in digits, the barcode stripped and the canonical status."""
    return orders.select(
        "seq",
        tax_id_digits(F.col("cnpj")).alias("cnpj"),
        strip_spaces(F.col("ean")).alias("ean"),
        canonical_status(F.col("status")).alias("canonical_status"),
        "quantity", "order_date", "strategy",
    ).distinct()


def hospital_regions(current: DataFrame, municipalities: DataFrame) -> DataFrame:
    """(cnpj, regiao) of each hospital in a registry with one record per tax id."""
    geography = municipalities.select("id_municipio", F.col("nome_regiao").alias("regiao"))
    hospitals = current.where(F.col("cnae_2_primaria").startswith("86")).select("cnpj", "id_municipio")
    return hospitals.join(geography, "id_municipio", "left").select("cnpj", "regiao")


def priced_one_per_line(
    lines: DataFrame,
    numbers: DataFrame,
    current: DataFrame,
    municipalities: DataFrame,
    barcodes: DataFrame,
    regional_rates: Mapping[str, float] = REGIONAL_TAX_RATES,
    annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES,
) -> DataFrame:
    """Price every distinct line exactly once, with cleaned keys.

    `numbers` holds (seq, final_order_no); `current` is one registry record per
    tax id; `barcodes` is one catalog row per barcode. Every dimension is
    unique on its join key, so no join can multiply a line and spend sums
    are not inflated. Keeps helper columns `matched_hospital` and
    `matched_product` for the unpriced-line report.
    """
    keyed = cleaned_lines(lines).join(numbers.select("seq", F.col("final_order_no").alias("order_no")), "seq")
    hosp = hospital_regions(current, municipalities).withColumnRenamed("cnpj", "h_cnpj")
    prod = barcodes.select(F.col("ean").alias("p_ean"), "avg_price")
    out = keyed.join(hosp, keyed.cnpj == hosp.h_cnpj, "left").join(prod, keyed.ean == prod.p_ean, "left")
    price = unit_price(F.col("avg_price"), F.col("regiao"), F.col("order_date"), regional_rates, annual_rates)
    total = F.when(F.col("canonical_status") == F.lit(CANCELLED), F.lit(0.0)).otherwise(F.col("quantity") * price)
    return out.select(
        "seq", "order_no", "cnpj", "ean", "canonical_status", "quantity", "order_date", "strategy", "regiao",
        price.alias("unit_price"), total.alias("total_price"),
        F.col("h_cnpj").isNotNull().alias("matched_hospital"), F.col("p_ean").isNotNull().alias("matched_product"),
    )


ONE_PER_LINE_COLUMNS = [
    "seq", "order_no", "cnpj", "ean", "canonical_status", "quantity", "order_date", "strategy", "regiao",
    "unit_price", "total_price",
]


def unpriced_line_counts(
    priced: DataFrame, annual_rates: Mapping[int, float] = ANNUAL_ADJUSTMENT_RATES
) -> DataFrame:
    """Lines without a unit price, counted by the first reason that explains it."""
    year = F.year("order_date")
    reason = (
        F.when(~F.col("matched_product"), F.lit("no_catalog_product"))
        .when(F.col("order_date").isNull() | ~year.isin([int(y) for y in annual_rates]), F.lit("no_adjustment_rate"))
        .otherwise(F.lit("no_mean_price"))
    )
    return priced.where(F.col("unit_price").isNull()).groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )

# All columns of the one-price-per-line table except the collision-free order
# number, which is sequential by nature and checked against a replay instead.
PRICED_ONE_PER_LINE_EXCEPT_NUMBER_SQL = f"""WITH {_q.CATALOG_CTE}, {_q.LINES_CTE}, {_q.CLEANED_LINES_CTE}, bc AS (
  SELECT *, row_number() OVER (PARTITION BY b ORDER BY sheet_date DESC, src_file DESC, src_row DESC) AS rn
  FROM (SELECT *, {_q.strip('ean')} AS b FROM catalog) WHERE regexp_full_match(b, '[0-9]{{13}}')
), p AS (
  SELECT k.*, h.regiao,
    bc.avg_price * (1 + {_q.regional_rate('h.regiao')}) * (1 + {_q.annual_rate('k.order_date')}) AS unit_price
  FROM k LEFT JOIN hosp h ON k.cnpj = h.cnpj LEFT JOIN bc ON k.ean = bc.b AND bc.rn = 1
)
SELECT seq, cnpj, ean, canonical_status, quantity, order_date, strategy, regiao, unit_price,
  CASE WHEN canonical_status = 'Cancelado' THEN 0.0 ELSE quantity * unit_price END AS total_price
FROM p"""
