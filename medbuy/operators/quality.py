"""Data-quality checks: order-line validation and tax-id display forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.functions import mask_tax_id
from medbuy.operators.orders import distinct_lines
from medbuy.schemas import CANONICAL_STATUSES

FIRST_VALID_DAY = "2023-01-01"
LAST_VALID_DAY = "2024-12-31"


def validation_reasons(lines: DataFrame) -> DataFrame:
    """Add `reasons`: the names of the rules a line breaks, in a fixed order.

    cnpj: null or not exactly 14 ASCII digits; ean: null or not exactly 13
    ASCII digits; status: not one of the canonical spellings (exact, composed
    form); quantity: null or below 1; order_date: null or outside 2023-2024;
    received_at: earlier than the order day. Text is compared exactly.
    """
    checks = [
        ("cnpj", F.col("cnpj").isNull() | ~F.col("cnpj").rlike(r"\A[0-9]{14}\z")),
        ("ean", F.col("ean").isNull() | ~F.col("ean").rlike(r"\A[0-9]{13}\z")),
        ("status", ~F.coalesce(F.col("status").isin(CANONICAL_STATUSES), F.lit(False))),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("order_date", F.col("order_date").isNull()
         | (F.col("order_date") < F.lit(FIRST_VALID_DAY).cast("date"))
         | (F.col("order_date") > F.lit(LAST_VALID_DAY).cast("date"))),
        ("received_at", F.coalesce(F.col("received_at") < F.col("order_date").cast("timestamp_ntz"), F.lit(False))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return lines.withColumn("reasons", F.filter(flagged, lambda x: x.isNotNull()))


def write_validated_lines(orders: DataFrame, path: str) -> None:
    """Check every distinct line once and write two new tables under `path`.

    `valid=true` is the clean feed and `valid=false` the quarantine; `reasons`
    names the broken rules.
    """
    checked = validation_reasons(distinct_lines(orders))
    checked.withColumn("valid", F.size("reasons") == 0).write.partitionBy("valid").parquet(path)


def tax_id_masking(orders: DataFrame, sheet: DataFrame, establishments: DataFrame) -> DataFrame:
    """Every distinct raw tax id of orders, sheet and registry with its display form."""
    raw = (
        orders.select(F.col("cnpj").alias("raw"))
        .unionByName(sheet.select(F.col("cnpj").alias("raw")))
        .unionByName(establishments.select(F.col("cnpj").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select("raw", mask_tax_id(F.col("raw")).alias("masked"))


ORDER_VALIDATION_SQL = """WITH lines AS (SELECT DISTINCT * FROM purchase_orders), r AS (
  SELECT seq, list_filter([
    CASE WHEN cnpj IS NULL OR NOT regexp_full_match(cnpj, '[0-9]{14}') THEN 'cnpj' END,
    CASE WHEN ean IS NULL OR NOT regexp_full_match(ean, '[0-9]{13}') THEN 'ean' END,
    CASE WHEN status IS NULL OR status NOT IN ('Aceito', 'Pendente de Aceite', 'Em Aprovação', 'Cancelado')
      THEN 'status' END,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'quantity' END,
    CASE WHEN order_date IS NULL OR order_date < DATE '2023-01-01' OR order_date > DATE '2024-12-31'
      THEN 'order_date' END,
    CASE WHEN received_at < CAST(order_date AS TIMESTAMP) THEN 'received_at' END
  ], lambda x: x IS NOT NULL) AS reasons FROM lines
)
SELECT seq, reasons FROM r WHERE len(reasons) > 0"""

TAX_ID_MASKING_SQL = r"""WITH raw AS (
  SELECT cnpj AS raw FROM purchase_orders UNION SELECT cnpj FROM price_sheet UNION SELECT cnpj FROM establishments
), d AS (SELECT raw, regexp_replace(raw, '[^0-9]', '', 'g') AS d FROM raw WHERE raw IS NOT NULL)
SELECT raw, regexp_replace(lpad(d, greatest(14, length(d))::INTEGER, '0'),
  '^([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]*)$', '\1.\2.\3/\4-\5') AS masked FROM d"""
