"""Price list and product catalog built from the regulator's price sheet.

All of these are narrow, row-local projections of the sheet except where a
report groups by a key; none of them shuffles the sheet more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.functions import (
    array_mean,
    barcode,
    class_id,
    class_name,
    clean_price,
    is_bad_price,
    parse_price_cells,
    strip_tax_id_punctuation,
)
from medbuy.schemas import CONSUMER_PRICE_COLUMNS, PRICE_COLUMNS
from medbuy.operators import _sql as _q

_TEXT_BEFORE_PRICES = [
    "src_file", "src_row", "sheet_date", "substance", "cnpj", "laboratory", "ggrem_code",
    "registration", "ean", "product", "presentation", "therapeutic_class", "product_type",
    "price_regime",
]
_FLAGS = ["hospital_only", "cap", "confaz_87", "icms_0", "label_stripe"]


def price_list(sheet: DataFrame, strict: bool = False) -> DataFrame:
    """Clean every sheet row into a typed price list, dropping none.

    Adds `cnpj_digits` (the manufacturer id with '.', '/' and '-' removed) and
    `therapeutic_class_id`, replaces `therapeutic_class` by the class name,
    reads the 15 price columns as doubles and adds `avg_price`, their row
    mean. With `strict`, an unreadable price cell fails the job; otherwise it
    reads as null.

    All price cells of a row are parsed by one array expression and the
    mean is folded over that array, so each cell is unstarred and parsed
    once, generated code stays small, and plans that use the list several
    times (self-joins of priced orders) stay quick to optimize.
    """
    parsed = sheet.select(*sheet.columns, parse_price_cells(PRICE_COLUMNS, strict).alias("_prices"))
    cols = [F.col(c) for c in _TEXT_BEFORE_PRICES if c != "therapeutic_class"]
    return parsed.select(
        *cols[:11],
        class_name(F.col("therapeutic_class")).alias("therapeutic_class"),
        *cols[11:],
        strip_tax_id_punctuation(F.col("cnpj")).alias("cnpj_digits"),
        class_id(F.col("therapeutic_class")).alias("therapeutic_class_id"),
        "pf_untaxed", "pmc_untaxed", "pmc_0",
        *[F.col("_prices")[i].alias(c) for i, c in enumerate(PRICE_COLUMNS)],
        *_FLAGS,
        array_mean(F.col("_prices")).alias("avg_price"),
    )


def consumer_priced(prices: DataFrame) -> DataFrame:
    """Keep price-list rows that carry a 17% consumer price; tests no other column."""
    return prices.where(F.col("pmc_17").isNotNull())


CATALOG_COLUMNS = [
    "src_file", "src_row", "cnpj", "cnpj_digits", "ean", "product", "substance",
    "presentation", "therapeutic_class_id", "therapeutic_class",
    *CONSUMER_PRICE_COLUMNS, "avg_price",
]


def product_catalog(sheet: DataFrame, strict: bool = False, extra: list[str] | None = None) -> DataFrame:
    """The product catalog: price-list rows with a consumer price, in catalog columns.

    The mean price is computed on the full row before narrowing, so it still
    counts the factory prices the catalog drops. Rows sharing a barcode all
    stay. `extra` adds further price-list columns (for example `sheet_date`).
    """
    cols = CATALOG_COLUMNS + list(extra or [])
    return consumer_priced(price_list(sheet, strict=strict)).select(*cols)


def sorted_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog ordered by product name, nulls last, ties by sheet position."""
    return catalog.orderBy(F.asc_nulls_last("product"), "src_file", "src_row")


def manufacturer_ids(sheet: DataFrame) -> DataFrame:
    """Distinct manufacturer ids of the whole sheet with '.', '/' and '-' removed.

    Every sheet row counts, priced or not; other characters, spaces included,
    are kept, so differently written ids stay apart.
    """
    return (
        sheet.select(strip_tax_id_punctuation(F.col("cnpj")).alias("cnpj"))
        .where(F.col("cnpj").isNotNull())
        .distinct()
    )


def price_cell_problems(sheet: DataFrame) -> DataFrame:
    """One row per non-null price cell that does not read as a number.

    Returns `src_file`, `src_row`, `column_name` and the unchanged `raw_value`.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in PRICE_COLUMNS])
    )
    return (
        sheet.select("src_file", "src_row", cells.alias("cell"))
        .select("src_file", "src_row", "cell.column_name", "cell.raw_value")
        .where(is_bad_price(F.col("raw_value")))
    )


def catalog_by_barcode(sheet: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One current catalog row per barcode, so orders can be priced without fan-out.

    Barcodes are stripped of surrounding white space and must be 13 ASCII
    digits. The kept row has the latest `sheet_date`, then the greatest
    `src_file` and `src_row`; `listings` counts the barcode's catalog rows.
    `extra` adds further catalog columns of the kept row.
    """
    rows = product_catalog(sheet, extra=["sheet_date", "ggrem_code"]).select(
        barcode(F.col("ean")).alias("ean"), "ggrem_code", "sheet_date", "src_file", "src_row",
        "substance", "avg_price", *extra,
    ).where(F.col("ean").isNotNull())
    latest = F.max_by(
        F.struct("ggrem_code", "sheet_date", "src_file", "src_row", "substance", "avg_price", *extra),
        F.struct("sheet_date", "src_file", "src_row"),
    )
    return (
        rows.groupBy("ean")
        .agg(latest.alias("r"), F.count(F.lit(1)).alias("listings"))
        .select("ean", "r.ggrem_code", "r.sheet_date", "r.src_file", "r.src_row", "r.substance",
                "r.avg_price", "listings", *[F.col(f"r.{c}").alias(c) for c in extra])
    )


def laboratory_product_counts(sheet: DataFrame) -> DataFrame:
    """Per manufacturer id: sheet rows, products listed and products with consumer prices.

    `laboratory` is the manufacturer's most frequent name, ties to the smallest.
    """
    rows = sheet.select(
        strip_tax_id_punctuation(F.col("cnpj")).alias("cnpj_digits"),
        "laboratory", "ggrem_code",
        clean_price(F.col("pmc_17")).isNotNull().alias("priced"),
    )
    names = (
        rows.groupBy("cnpj_digits", "laboratory").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cnpj_digits")
        .agg(F.min_by("laboratory", F.struct(-F.col("n"), F.col("laboratory"))).alias("laboratory"))
    )
    counts = rows.groupBy("cnpj_digits").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.count_distinct("ggrem_code").alias("products"),
        F.count_distinct(F.when(F.col("priced"), F.col("ggrem_code"))).alias("priced_products"),
    )
    return counts.join(names, counts.cnpj_digits.eqNullSafe(names.cnpj_digits), "left").select(
        counts.cnpj_digits, names.laboratory, "sheet_rows", "products", "priced_products"
    )


def sheet_release_summary(sheet: DataFrame) -> DataFrame:
    """Per export file: rows, priced rows, bad price cells, products and new products.

    A product is new in a file when its code appears in no file with an
    earlier sheet date.
    """
    bad = sum((is_bad_price(F.col(c)).cast("long") for c in PRICE_COLUMNS), F.lit(0).cast("long"))
    per_file = sheet.groupBy("src_file").agg(
        F.min("sheet_date").alias("sheet_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(clean_price(F.col("pmc_17"))).alias("priced_rows"),
        F.sum(bad).alias("bad_cells"),
        F.count_distinct("ggrem_code").alias("products"),
    )
    file_codes = sheet.select("src_file", "ggrem_code").where(F.col("ggrem_code").isNotNull()).distinct()
    file_dates = per_file.select("src_file", F.col("sheet_date").alias("file_date"))
    dated_codes = file_codes.join(file_dates, "src_file")
    first_seen = dated_codes.groupBy("ggrem_code").agg(F.min("file_date").alias("first_date"))
    new = (
        dated_codes
        .join(first_seen, "ggrem_code")
        .where(F.col("first_date") >= F.col("file_date"))
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("new_products"))
    )
    return per_file.join(new, "src_file", "left").select(
        "src_file", "sheet_date", "rows", "priced_rows", "bad_cells", "products",
        F.coalesce("new_products", F.lit(0)).cast("long").alias("new_products"),
    )


# Reference SQL (DuckDB) stating what the catalog queries return --------------

PRICE_LIST_SQL = f"""WITH {_q.PRICE_LIST_CTE}
SELECT * FROM price_list_mean"""

PRODUCT_CATALOG_SQL = f"""WITH {_q.CATALOG_CTE}
SELECT src_file, src_row, cnpj, cnpj_digits, ean, product, substance, presentation,
  therapeutic_class_id, therapeutic_class, pmc_17, pmc_17_5, pmc_18, pmc_19, pmc_20, pmc_21, pmc_22,
  avg_price
FROM catalog ORDER BY product NULLS LAST, src_file, src_row"""

MANUFACTURER_IDS_SQL = f"""SELECT DISTINCT {_q.unpunct('cnpj')} AS cnpj FROM price_sheet WHERE cnpj IS NOT NULL"""

PRICE_CELL_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT src_file, src_row, '{c}' AS column_name, {c} AS raw_value FROM price_sheet WHERE {_q.bad_price(c)}"
    for c in PRICE_COLUMNS
)

CATALOG_BY_BARCODE_SQL = f"""WITH {_q.CATALOG_CTE},
rows AS (
  SELECT CASE WHEN regexp_full_match({_q.strip('ean')}, '[0-9]{{13}}') THEN {_q.strip('ean')} END AS bc,
    ggrem_code, sheet_date, src_file, src_row, substance, avg_price FROM catalog
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bc ORDER BY sheet_date DESC, src_file DESC, src_row DESC) AS rn,
    count(*) OVER (PARTITION BY bc) AS listings
  FROM rows WHERE bc IS NOT NULL
)
SELECT bc AS ean, ggrem_code, sheet_date, src_file, src_row, substance, avg_price, listings
FROM ranked WHERE rn = 1"""

LABORATORY_PRODUCT_COUNTS_SQL = f"""WITH rows AS (
  SELECT {_q.unpunct('cnpj')} AS cnpj_digits, laboratory, ggrem_code,
    {_q.clean_price('pmc_17')} IS NOT NULL AS priced FROM price_sheet
), names AS (
  SELECT cnpj_digits, laboratory, row_number() OVER (PARTITION BY cnpj_digits ORDER BY count(*) DESC, laboratory) AS rn
  FROM rows GROUP BY cnpj_digits, laboratory
)
SELECT r.cnpj_digits, n.laboratory, count(*) AS sheet_rows, count(DISTINCT r.ggrem_code) AS products,
  count(DISTINCT CASE WHEN r.priced THEN r.ggrem_code END) AS priced_products
FROM rows r LEFT JOIN names n ON r.cnpj_digits IS NOT DISTINCT FROM n.cnpj_digits AND n.rn = 1
GROUP BY r.cnpj_digits, n.laboratory"""

SHEET_RELEASE_SUMMARY_SQL = f"""WITH files AS (
  SELECT src_file, min(sheet_date) AS sheet_date, count(*) AS rows,
    count({_q.clean_price('pmc_17')}) AS priced_rows,
    sum({' + '.join(f'CAST({_q.bad_price(c)} AS BIGINT)' for c in PRICE_COLUMNS)}) AS bad_cells,
    count(DISTINCT ggrem_code) AS products
  FROM price_sheet GROUP BY src_file
), codes AS (
  SELECT DISTINCT s.src_file, s.ggrem_code, f.sheet_date FROM price_sheet s JOIN files f USING (src_file)
  WHERE s.ggrem_code IS NOT NULL
)
SELECT f.src_file, f.sheet_date, f.rows, f.priced_rows, f.bad_cells, f.products,
  (SELECT count(*) FROM codes c WHERE c.src_file = f.src_file AND NOT EXISTS (
     SELECT 1 FROM codes e WHERE e.ggrem_code = c.ggrem_code AND e.sheet_date < c.sheet_date)) AS new_products
FROM files f"""
