import datetime as dt

import pytest
from pyspark.sql import functions as F

from medbuy.functions.text import canonical_status
from medbuy.operators import orders as ords
from medbuy.operators import registry
from medbuy.operators.pricing import unit_price
from medbuy.plans import inputs as src
from medbuy.plans import queries as q
from medbuy.schemas import PURCHASE_ORDERS
from medbuy.storage import work_dir
from medbuy.streaming import addresses, corrections, monthly


def test_monthly_table_equals_the_distinct_feed(spark, odd_dir):
    feed = src.orders(spark, odd_dir)
    path = "file://" + work_dir(spark, "monthly-test")
    for part in range(3):
        monthly.load_orders_batch(spark, feed.where(F.col("seq") % 3 == part), path)
    monthly.load_orders_batch(spark, feed.where(F.col("seq") % 3 == 0), path)
    stored = monthly.read_monthly(spark, path)
    expected = feed.distinct().withColumn("order_month", F.trunc("order_date", "month"))
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_monthly_loads_write_each_line_once(spark):
    path = work_dir(spark, "monthly-once-test")
    days = F.expr("if(id % 7 = 0, null, date_add(date'2023-01-01', cast(id % 90 as int)))")
    feed = spark.range(300).select("id", days.alias("order_date")).select(
        *[F.col("order_date") if f.name == "order_date" else F.col("id").cast(f.dataType).alias(f.name) if f.name in ("seq", "order_no", "quantity")
          else F.lit(None).cast(f.dataType).alias(f.name) for f in PURCHASE_ORDERS.fields])
    for first in (0, 100, 50, 200):  # the third load brings only lines that are stored already
        monthly.load_orders_batch(spark, feed.where(F.col("seq").between(first, first + 99)), path)
    assert spark.read.parquet(f"{path}/data").count() == 300
    stored = monthly.read_monthly(spark, path).drop("order_month")
    assert stored.exceptAll(feed).isEmpty() and feed.exceptAll(stored).isEmpty()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_address_history_merged_year_by_year(spark, small_dir, odd_dir, which):
    listings = src.establishments(spark, small_dir if which == "small" else odd_dir)
    path = work_dir(spark, "addresses-test")
    years = sorted(r.ano for r in listings.select("ano").distinct().collect())
    for year in years:
        for _ in range(1 + (year == years[-1])):  # merging the latest year again changes nothing
            addresses.merge_listing(spark, listings.where(F.col("ano") == year), path, buckets=3)
        so_far = registry.establishment_address_history(listings.where(F.col("ano") <= year))
        merged = addresses.read_history(spark, path)
        assert merged.exceptAll(so_far).isEmpty() and so_far.exceptAll(merged).isEmpty()


def test_strict_year_is_checked_without_a_price(spark):
    line = spark.createDataFrame([(None, "Sul", dt.date(2031, 1, 1))], "p double, r string, d date")
    with pytest.raises(Exception, match="2031"):
        line.select(unit_price(F.col("p"), F.col("r"), F.col("d"), strict=True)).collect()


def test_status_matches_only_the_same_letters(spark):
    texts = [" EM APROVA\u00c7\u00c3O", "em aprovac\u0327a\u0303o ", "\uff21ceito", "Acei\u00adto", "Aceit\u00ba", "cancelado"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(canonical_status(F.col("t"))).collect()
    assert [r[0] for r in found] == ["Em Aprova\u00e7\u00e3o", "Em Aprova\u00e7\u00e3o", None, None, None, "Cancelado"]


def test_repeats_take_one_shuffle(spark, small_dir):
    plan = ords.repeated_orders(src.orders(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count(" Sort [") == 1


def test_late_release_moves_no_stored_line(spark, small_dir, monkeypatch):
    plans, replace = [], corrections.replace_parts

    def kept_plan(spark, rows, path, column):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(spark, rows, path, column)

    monkeypatch.setattr(corrections, "replace_parts", kept_plan)
    assert q.late_release_corrections(spark, small_dir).count() > 0
    assert "LeftAnti" not in plans[-1] and "strategy=broadcast" in plans[-1]
