"""Synthetic draws (reproducibility, domains, frequencies) and the batch job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from medbuy.operators import sampling
from medbuy.plans import inputs as src
from medbuy.plans import queries as q


def test_synthesize_is_reproducible_across_partitionings(spark, small_dir):
    hospitals = src.hospitals(spark, small_dir)
    catalog = src.catalog(spark, small_dir)
    a = sampling.synthesize_orders(spark, hospitals, catalog, n=5000, seed=7).repartition(1)
    b = sampling.synthesize_orders(spark, hospitals.repartition(8), catalog.repartition(8), n=5000, seed=7)
    assert sorted(a.collect()) == sorted(b.repartition(8).collect())
    c = sampling.synthesize_orders(spark, hospitals, catalog, n=5000, seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_synthesize_domains_and_marginals(spark, small_dir):
    hospitals = src.hospitals(spark, small_dir)
    catalog = src.catalog(spark, small_dir)
    n = 100_000
    df = sampling.synthesize_orders(spark, hospitals, catalog, n=n, seed=3).cache()
    stats = df.agg(
        F.count("*").alias("rows"), F.count_distinct("seq").alias("seqs"),
        F.min("order_no").alias("lo"), F.max("order_no").alias("hi"),
        F.min("quantity").alias("qlo"), F.max("quantity").alias("qhi"),
        F.min("order_date").alias("dlo"), F.max("order_date").alias("dhi"),
        F.avg((F.col("strategy") == "Contrato").cast("double")).alias("contract"),
    ).first()
    assert stats.rows == n and stats.seqs == n
    assert 100000 <= stats.lo and stats.hi <= 999999
    assert stats.qlo == 1 and stats.qhi == 30
    assert stats.dlo >= dt.date(2023, 1, 1) and stats.dhi <= dt.date(2025, 1, 31)
    assert abs(stats.contract - 0.5) < 0.01
    for r in df.groupBy("status").count().collect():
        assert abs(r["count"] / n - 1 / 3) < 0.01
    # Each registry tax id is drawn in proportion to its number of registry tuples.
    tuples = {r.cnpj: r["count"] for r in hospitals.groupBy("cnpj").count().collect()}
    total = sum(tuples.values())
    drawn = {r.cnpj: r["count"] for r in df.groupBy("cnpj").count().collect()}
    assert set(drawn) <= set(tuples)
    assert all(abs(drawn.get(k, 0) / n - v / total) < 0.01 for k, v in tuples.items())
    eans = {r.ean for r in catalog.select("ean").distinct().collect()}
    assert {r.ean for r in df.select("ean").distinct().collect()} <= eans


def test_empty_registry_fails(spark, small_dir):
    hospitals = src.hospitals(spark, small_dir).limit(0)
    with pytest.raises(Exception, match="empty hospital registry"):
        sampling.synthesize_orders(spark, hospitals, src.catalog(spark, small_dir), n=10, seed=1).collect()


def test_draw_hospital_keys_one_per_seq(spark, small_dir):
    df = q.draw_hospital_keys(spark, small_dir, seed=11)
    orders = src.orders(spark, small_dir)
    assert df.count() == orders.select("seq").distinct().count() == df.select("seq").distinct().count()
    registry = {r.cnpj for r in src.hospitals(spark, small_dir).select("cnpj").collect()}
    assert {r.cnpj for r in df.select("cnpj").distinct().collect()} <= registry
