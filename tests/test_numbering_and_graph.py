"""Collision-free numbering and product clusters against brute-force versions."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from medbuy.functions import barcode
from medbuy.operators import numbering
from medbuy.plans import inputs as src
from medbuy.plans import queries as q
from pyspark.sql import functions as F


def brute_force_numbers(rows):
    taken = set()
    out = {}
    for seq, no in sorted(rows):
        k = no
        while k in taken:
            k += 1
        taken.add(k)
        out[seq] = k
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_unique_numbers_match_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    lines = src.orders(spark, folder).select("seq", "order_no").distinct().collect()
    expected = brute_force_numbers([(r.seq, r.order_no) for r in lines])
    got = {r.seq: r.final_order_no for r in q.unique_order_numbers(spark, folder).collect()}
    assert got == expected


def test_unique_numbers_small_chunks_and_dense_collisions(spark):
    # Made-up lines: many collisions on few numbers, so most lines overflow past the largest.
    rows = [(i, 100 + (i * 7) % 13) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, order_no long")
    got = {r.seq: r.final_order_no for r in numbering.unique_order_numbers(spark, df, chunk_lines=50).collect()}
    assert got == brute_force_numbers(rows)


def test_sweep_takes_little_memory_per_line():
    random = np.random.default_rng(0)
    seq, order_no = random.permutation(200_000), random.integers(1000, 60_000, 200_000)
    tracemalloc.start()
    try:
        numbering.sweep(seq, order_no, 60_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 120 * len(seq)


def test_unique_numbers_laws(spark, small_dir):
    df = q.unique_order_numbers(spark, small_dir)
    rows = df.collect()
    assert len({r.final_order_no for r in rows}) == len(rows)
    assert all(r.final_order_no >= r.order_no for r in rows)


def brute_force_clusters(pairs, codes):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, b in pairs:
        ra, rb = find(("c", c)), find(("b", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for c in codes:
        groups.setdefault(find(("c", c)), []).append(c)
    bcs = {}
    for c, b in pairs:
        bcs.setdefault(find(("c", c)), set()).add(b)
    out = {}
    for root, members in groups.items():
        for c in members:
            out[c] = (min(members), len(members), len(bcs.get(root, ())))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clusters_match_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    sheet = src.sheet(spark, folder)
    pairs = [(r.ggrem_code, r.bc) for r in sheet.select("ggrem_code", barcode(F.col("ean")).alias("bc"))
             .where("ggrem_code is not null and bc is not null").distinct().collect()]
    codes = [r.ggrem_code for r in sheet.select("ggrem_code").where("ggrem_code is not null").distinct().collect()]
    expected = brute_force_clusters(pairs, codes)
    got = {r.ggrem_code: (r.cluster_id, r.codes, r.barcodes) for r in q.product_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_clusters_follow_chains(spark):
    # Made-up sheet rows: codes c3-c2-c1 chained through shared barcodes, c9 alone.
    rows = [("c3", "7890000000001"), ("c2", "7890000000001"), ("c2", " 7890000000002 "),
            ("c1", "7890000000002"), ("c9", "    -     "), ("c9", None)]
    sheet = spark.createDataFrame(rows, "ggrem_code string, ean string")
    from medbuy.operators.graph import product_identity_clusters

    got = {r.ggrem_code: (r.cluster_id, r.codes, r.barcodes) for r in product_identity_clusters(sheet).collect()}
    assert got == {"c1": ("c1", 3, 2), "c2": ("c1", 3, 2), "c3": ("c1", 3, 2), "c9": ("c9", 1, 0)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_priced_one_per_line(spark, small_dir, odd_dir, which):
    from medbuy.operators.pricing import PRICED_ONE_PER_LINE_EXCEPT_NUMBER_SQL
    from tests.oracle import assert_same, duck

    folder = small_dir if which == "small" else odd_dir
    df = q.priced_orders_one_per_line(spark, folder).cache()
    assert df.count() == df.select("seq").distinct().count()
    assert_same(df.drop("order_no"), duck(folder), PRICED_ONE_PER_LINE_EXCEPT_NUMBER_SQL)
    numbers = {r.seq: r.final_order_no for r in q.unique_order_numbers(spark, folder).collect()}
    assert {r.seq: r.order_no for r in df.select("seq", "order_no").collect()} == numbers


def test_components_of_long_chains_and_stars(spark):
    from medbuy.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1200)]
    odd = [(7, 7), (None, 5), (9, 8), (8, 9)]
    got = dict(connected_components(spark.createDataFrame(chain + star + odd, "x long, y long")).collect())
    assert got == {i: 100 for i in range(101, 401)} | {i: 1000 for i in range(1001, 1200)} | {9: 8}
