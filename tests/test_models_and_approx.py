"""Approximate aggregates within their error bounds, models against their baselines,
and the incremental price table against the batch one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medbuy.functions import strip_spaces, tax_id_digits
from medbuy.operators import catalog as cat
from medbuy.operators import history
from medbuy.plans import inputs as src
from medbuy.plans import queries as q
from medbuy.storage import work_dir
from medbuy.streaming import releases
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_buyers_within_error(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    orders = src.orders(spark, folder).where("ean is not null and cnpj is not null and order_date is not null")
    exact = orders.groupBy(strip_spaces(F.col("ean")).alias("ean"), F.trunc("order_date", "month").alias("month")) \
        .agg(F.count_distinct(tax_id_digits(F.col("cnpj"))).alias("exact"))
    got = q.distinct_buyers_per_product_approx(spark, folder)
    rows = exact.join(got, ["ean", "month"], "full").collect()
    assert rows and all(r.exact is not None and r.buyers is not None for r in rows)
    for r in rows:
        allowed = 0.05 * r.exact + (1 if r.exact < 50 else 0)
        assert abs(r.buyers - r.exact) <= allowed


@pytest.mark.parametrize("which", ["small", "odd"])
def test_latest_prices_incremental_matches_batch(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    prices = cat.price_list(src.sheet(spark, folder))
    base = work_dir(spark, "latest-test")
    out = releases.merge_releases(spark, prices, f"{base}/cur", f"{base}/lst", buckets=8)
    assert_same(out, duck(folder), history.LATEST_PRODUCT_PRICES_SQL)
    # Merging the latest release again changes nothing.
    last = prices.agg(F.max("sheet_date")).first()[0]
    releases.merge_release(spark, prices.where(F.col("sheet_date") == last), f"{base}/cur", f"{base}/lst", 8)
    assert_same(releases.read_current(spark, f"{base}/cur"), duck(folder), history.LATEST_PRODUCT_PRICES_SQL)
    assert_same(q.latest_product_prices(spark, folder), duck(folder), history.LATEST_PRODUCT_PRICES_SQL)
