"""Prices summed per line, and the joins below them, where many catalog rows share a barcode."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medbuy.operators import pricing, reports
from medbuy.operators.joins import left_join_null_safe

DAY = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up lines, hospitals and catalog rows: the missing barcode has three catalog rows, one hospital two addresses.
    orders = spark.createDataFrame(
        [(1, 100, "11", None, "Aceito", 2, DAY, "Spot"), (2, 100, "11", None, "Cancelado", 5, DAY, "Spot"),
         (2, 100, "11", None, "Cancelado", 5, DAY, "Spot"), (3, 101, "22", "A", "Aceito", 1, DAY, "Spot"),
         (4, 102, "33", "B", "Aceito", None, DAY, "Spot"), (5, 103, None, "A", "Aceito", 3, dt.date(2025, 1, 1), "Spot")],
        "seq long, order_no long, cnpj string, ean string, status string, quantity long, order_date date, strategy string")
    hospitals = spark.createDataFrame(
        [("11", "Old", "SP", "Sudeste"), ("11", "New", "RS", "Sul"), ("22", "Other", None, None)],
        "cnpj string, razao_social string, sigla_uf string, regiao string")
    catalog = spark.createDataFrame(
        [(None, 10.0, "m1"), (None, 20.0, "m1"), (None, None, "m2"), ("A", 8.0, "m1"), ("A", 4.0, "m2")],
        "ean string, avg_price double, cnpj_digits string")
    return orders, hospitals, catalog


def test_line_sums_equal_the_sums_of_priced_orders(tables):
    expected = {r.seq: r for r in pricing.priced_orders(*tables).groupBy("seq").agg(
        F.first("cnpj").alias("cnpj"), F.count(F.lit(1)).alias("rows"), F.count("unit_price").alias("priced_rows"),
        F.sum("quantity").alias("quantity"), F.sum("unit_price").alias("unit_price"),
        F.sum("total_price").alias("total_price"), F.min("razao_social").alias("razao_social")).collect()}
    got = pricing.priced_line_sums(*tables).collect()
    assert sorted(r.seq for r in got) == [1, 2, 3, 4, 5]
    for r in got:
        assert {k: pytest.approx(v) for k, v in expected[r.seq].asDict().items()} == {k: r[k] for k in expected[r.seq].asDict()}


def test_top_hospitals_take_line_sums(tables):
    top = reports.top_hospitals_by_spend(pricing.priced_line_sums(*tables), 1).first()
    assert (top.rank, top.razao_social) == (1, "New")
    assert top.spend == pytest.approx(2 * 30 * (1.22 + 1.175) * 1.06)


def test_lines_of_a_much_repeated_key_are_dealt_to_several_tasks(spark):
    left = spark.range(200).select("id", F.lit(None).cast("string").alias("k")).unionByName(
        spark.createDataFrame([(900, "one"), (901, "none")], "id long, k string"))
    right = spark.range(300).select(F.lit(None).cast("string").alias("r"), F.col("id").alias("v")).unionByName(
        spark.createDataFrame([("one", 7)], "r string, v long"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = left_join_null_safe(left, right, "k", "r", repeated=True).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.id: r.v for r in rows if r.k} == {900: 7, 901: None}
    pairs = [(r.id, r.v) for r in rows if r.k is None]
    assert len(pairs) == len(set(pairs)) == 200 * 300
    assert len({r.task for r in rows if r.k is None}) > 1


def test_spend_by_hospital_counts_lines_and_rows(tables):
    got = {r.cnpj: r for r in reports.spend_by_hospital(pricing.priced_line_sums(*tables)).collect()}
    buyer = got["00.000.000/0000-11"]
    assert (buyer["lines"], buyer["rows"], buyer["quantity"], buyer["cancelled_lines"]) == (2, 12, 42, 1)


def test_spend_by_product_averages_over_rows(tables):
    got = {r.ean: r for r in reports.spend_by_product(pricing.priced_line_sums(*tables)).collect()}
    assert (got[None]["lines"], got[None]["quantity"]) == (2, 42)
    assert got[None]["avg_unit_price"] == pytest.approx(15 * (1.22 + 1.175) / 2 * 1.06)
    assert got["B"]["avg_unit_price"] is None


def test_spend_by_laboratory_counts_rows_with_a_total(spark, tables):
    labs = spark.createDataFrame([("m1", "Maker")], "cnpj string, razao_social string")
    got = {r.cnpj_digits: r for r in reports.spend_by_laboratory(pricing.priced_line_sums(*tables), tables[2], labs).collect()}
    assert {k: (r["laboratory"], r["lines"], r["quantity"]) for k, r in got.items()} == {"m1": ("Maker", 1, 2), "m2": (None, 1, 2)}
    assert got["m1"]["spend"] == pytest.approx(12 * 1.06)


def test_what_the_rows_of_a_line_share_is_computed_before_the_catalog_join(tables):
    plan = pricing.priced_orders(*tables)._jdf.queryExecution().optimizedPlan().toString()
    rows, lines = plan.split("Join", 1)
    assert "regexp_replace" in lines and "regexp_replace" not in rows
    assert "map" not in rows.lower()


def test_first_orders_are_chosen_before_the_joins(tables):
    order = [F.col(c).asc_nulls_last() for c in pricing.PRICED_COLUMNS[1:2] + pricing.PRICED_COLUMNS[:1] + pricing.PRICED_COLUMNS[2:]]
    every = pricing.priced_orders(*tables).orderBy(*order).collect()
    for n in (1, 7, 100):
        first = pricing.priced_orders(*tables, first=n)
        assert first.orderBy(*order).limit(n).collect() == every[:n]
    assert "GlobalLimit" in first._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
