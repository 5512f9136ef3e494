"""Delimited order feed: splits, line numbers, quarantine and validated tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from medbuy.plans import inputs as src
from medbuy.operators import quality
from medbuy.operators.orders import distinct_lines
from medbuy.sources.order_feed import FEED_COLUMNS, read_order_feed, write_order_feed
from medbuy.storage import work_dir

HEADER = ";".join(FEED_COLUMNS)
GOOD = "{};100001;12345678000190;7890000000001;Aceito;3;2024-01-02;Spot;2024-01-03T10:00:00.000001"
# Made up for the test: a text quantity, a short line, a bad date, a blank line.
BAD = ["x;100002;;;Aceito;3;;Spot;2024-01-03T10:00:00", "3;100003;12345678000190", "4;100004;;;Cancelado;;2024-13-45;Spot;2024-01-03T10:00:00", ""]


@pytest.fixture()
def small_splits(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_across_splits(spark, small_splits, tmp_path, line_end):
    expected, seqs = [], []
    for name in ("a.csv", "b.csv"):
        lines = [HEADER]
        for i in range(500):
            seqs.append(len(seqs))
            lines.append(GOOD.format(seqs[-1]))
            if i % 37 == 0:
                lines.append(BAD[i // 37 % 4])
                expected.append((name, len(lines), lines[-1]))
        (tmp_path / name).write_bytes((line_end.join(lines) + line_end).encode())
    (tmp_path / "no_header.csv").write_text("some;other;names\n" + GOOD.format(len(seqs)))
    good, quarantine = read_order_feed(spark, str(tmp_path))
    assert good.rdd.getNumPartitions() > 10
    assert sorted(r.seq for r in good.collect()) == [*seqs, len(seqs)]
    assert sorted(map(tuple, quarantine.collect())) == sorted([*expected, ("no_header.csv", 1, "some;other;names")])


def test_feed_and_quarantine_are_written(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, GOOD.format(1), *BAD, "5;100005;;;Cancelado;;;Contrato;2024-01-03T10:00:00"]))
    tables = work_dir(spark, "feed-test")
    write_order_feed(spark, str(tmp_path), f"{tables}/feed", f"{tables}/quarantine")
    rows = {r.seq: r for r in spark.read.parquet(f"{tables}/feed").collect()}
    assert set(rows) == {1, 5} and rows[5].cnpj is None and rows[5].quantity is None and rows[5].order_date is None
    assert sorted(r.line_no for r in spark.read.parquet(f"{tables}/quarantine").collect()) == [3, 4, 5, 6]


def test_validated_lines_are_split_into_two_tables(spark, odd_dir):
    orders = src.orders(spark, odd_dir)
    path = work_dir(spark, "validated-test")
    quality.write_validated_lines(orders, path)
    clean, quarantine = (spark.read.parquet(os.path.join(path, f"valid={v}")) for v in ("true", "false"))
    assert clean.where(F.size("reasons") > 0).isEmpty() and quarantine.where(F.size("reasons") == 0).isEmpty()
    both = clean.unionByName(quarantine).select(orders.columns)
    lines = distinct_lines(orders)
    assert both.exceptAll(lines).isEmpty() and lines.exceptAll(both).isEmpty()
