"""Order-feed operators: redelivery removal, repeat detection and renumbering.

"First" is defined by `seq`, the feed position of a line, never by physical
row order, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.functions import is_cancelled_loose, mask_tax_id, strip_spaces
from medbuy.schemas import ORDER_COLUMNS
from medbuy.operators import _sql as _q


def distinct_lines(orders: DataFrame) -> DataFrame:
    """Keep one copy of each line; redelivered copies share `seq` and are identical."""
    return orders.distinct()


def distinct_lines_by_order_no(orders: DataFrame) -> DataFrame:
    """Like `distinct_lines`, but computed inside an `order_no` window.

    Copies of a line carry the same `order_no`, so they are adjacent once the
    feed is clustered by `order_no` and sorted by `seq`. Dropping them there
    lets the repeat window that follows reuse the same shuffle and sort
    instead of paying for a second exchange on `seq`.
    """
    before = F.lag("seq").over(Window.partitionBy("order_no").orderBy("seq"))
    return orders.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("seq"))).drop("_before")


def _repeat_position(key: str = "order_no", order: str = "seq"):
    return F.row_number().over(Window.partitionBy(key).orderBy(order)).cast("long")


def flag_repeats(lines: DataFrame, key: str = "order_no", order: str = "seq") -> DataFrame:
    """Add `is_repeat`: false for the first line of each key by `order`, true for the rest."""
    return lines.withColumn("is_repeat", _repeat_position(key, order) > 1)


def number_repeats(lines: DataFrame, key: str = "order_no", order: str = "seq") -> DataFrame:
    """Add `repeat_no` (0 for the first line of a key, then 1, 2, ...) and `new_order_no`.

    `new_order_no = order_no + repeat_no`; this one-pass renumbering can
    collide with other numbers (100, 100, 101 becomes 100, 101, 101).
    """
    pos = _repeat_position(key, order)
    return lines.withColumn("repeat_no", pos - 1).withColumn("new_order_no", F.col(key) + pos - 1)


def renumber_repeats(lines: DataFrame, key: str = "order_no", order: str = "seq") -> DataFrame:
    """Replace `key` by `key + repeat number`, keeping all other columns."""
    return lines.withColumn(key, F.col(key) + _repeat_position(key, order) - 1)


def repeated_orders(orders: DataFrame) -> DataFrame:
    """Lines reusing an order number already used by a lower `seq`, original number kept.

    The buyer tax id is masked. Row count = distinct seq - distinct order_no.
    """
    flagged = flag_repeats(distinct_lines_by_order_no(orders))
    return flagged.where("is_repeat").select(
        *[mask_tax_id(F.col(c)).alias(c) if c == "cnpj" else F.col(c) for c in ORDER_COLUMNS]
    )


def renumber_collisions(orders: DataFrame) -> DataFrame:
    """Renumbered order numbers still held by two or more lines."""
    numbered = number_repeats(distinct_lines_by_order_no(orders))
    return (
        numbered.groupBy("new_order_no")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("lines") >= 2)
    )


def redelivered_lines(orders: DataFrame) -> DataFrame:
    """Lines delivered more than once, with the number of copies and their reception time."""
    return (
        orders.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
        .where(F.col("copies") >= 2)
    )


def suspected_double_orders(orders: DataFrame, days: int = 7) -> DataFrame:
    """Lines that repeat the hospital, product and quantity of a line at most `days` days older.

    Order numbers don't matter, as a purchase entered twice gets a new one.
    Each line is compared with its direct predecessor by order date and `seq`;
    cancelled lines and lines without a buyer, product, date or positive
    quantity are left out, and so are redelivered copies.
    """
    lines = distinct_lines(orders).where(
        F.col("cnpj").isNotNull() & F.col("ean").isNotNull() & F.col("order_date").isNotNull()
        & (F.col("quantity") >= 1) & ~is_cancelled_loose(F.col("status"))
    ).select("seq", F.regexp_replace("cnpj", "[^0-9]", "").alias("cnpj"), strip_spaces(F.col("ean")).alias("ean"),
             "quantity", "order_date")
    purchases = Window.partitionBy("cnpj", "ean", "quantity").orderBy("order_date", "seq")
    apart = F.datediff("order_date", F.lag("order_date").over(purchases)).cast("long")
    return lines.select("seq", F.lag("seq").over(purchases).alias("earlier_seq"), "cnpj", "ean", "quantity",
                        "order_date", apart.alias("days_apart")).where(F.col("days_apart") <= days)


# Reference SQL (DuckDB) stating what the order-feed queries return -----------

SUSPECTED_DOUBLE_ORDERS_SQL = f"""WITH {_q.LINES_CTE}, kept AS (
  SELECT seq, regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, {_q.strip('ean')} AS ean, quantity, order_date
  FROM lines WHERE cnpj IS NOT NULL AND ean IS NOT NULL AND order_date IS NOT NULL AND quantity >= 1
    AND lower(nfc_normalize({_q.strip('status')})) <> 'cancelado'
), pairs AS (
  SELECT seq, lag(seq) OVER w AS earlier_seq, cnpj, ean, quantity, order_date,
    date_diff('day', lag(order_date) OVER w, order_date) AS days_apart
  FROM kept WINDOW w AS (PARTITION BY cnpj, ean, quantity ORDER BY order_date, seq)
)
SELECT * FROM pairs WHERE days_apart <= 7"""

_NUMBERED = f"""WITH {_q.LINES_CTE}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY seq) - 1 AS repeat_no FROM lines
)"""

FLAG_REPEATED_ORDERS_SQL = f"{_NUMBERED} SELECT seq, order_no, repeat_no > 0 AS is_repeat FROM numbered"

NUMBER_REPEATED_ORDERS_SQL = f"""{_NUMBERED}
SELECT seq, order_no, repeat_no, order_no + repeat_no AS new_order_no FROM numbered"""

REPEATED_ORDERS_SQL = f"""{_NUMBERED}
SELECT seq, order_no, {_q.mask('cnpj')} AS cnpj, ean, status, quantity, order_date, strategy
FROM numbered WHERE repeat_no > 0"""

RENUMBER_COLLISIONS_SQL = f"""{_NUMBERED}
SELECT order_no + repeat_no AS new_order_no, count(*) AS lines, min(seq) AS first_seq, max(seq) AS last_seq
FROM numbered GROUP BY 1 HAVING count(*) >= 2"""

REDELIVERED_ORDER_LINES_SQL = """SELECT seq, count(*) AS copies, min(received_at) AS received_at
FROM purchase_orders GROUP BY seq HAVING count(*) >= 2"""
