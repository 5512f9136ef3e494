"""Golden cases for the column rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from medbuy.functions import (
    canonical_status,
    class_id,
    class_name,
    clean_price,
    company_root,
    is_bad_price,
    mask_tax_id,
    array_mean,
    strip_tax_id_punctuation,
)
from medbuy.operators import catalog as cat
from medbuy.operators import orders as ords
from medbuy.operators.pricing import line_total, unit_price
from medbuy.schemas import PRICE_COLUMNS, SHEET_COLUMNS


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_price_cells(spark):
    df = one_col(spark, ["12.50*", " 7 ", "nan", None, "12,5", "*", " 3.5 ", "", "1e3", "-2."])
    got = [r[0] for r in df.select(clean_price(F.col("v"))).collect()]
    assert got == [12.5, 7.0, None, None, None, None, 3.5, None, None, -2.0]
    bad = [r[0] for r in df.select(is_bad_price(F.col("v"))).collect()]
    assert bad == [False, False, True, False, True, True, False, True, True, False]


def test_strict_price_list_fails_on_unreadable_cell(spark):
    row = {c: None for c in SHEET_COLUMNS}
    row.update(src_file="f.csv", src_row=1, sheet_date=dt.date(2024, 1, 5), pf_17="12,5")
    sheet = spark.createDataFrame([row], "src_file string, src_row long, sheet_date date, "
                                  + ", ".join(f"{c} string" for c in SHEET_COLUMNS))
    with pytest.raises(Exception, match="unreadable pf_17 cell"):
        cat.price_list(sheet, strict=True).collect()
    assert cat.price_list(sheet).first().pf_17 is None


def test_therapeutic_class_parts(spark):
    df = one_col(spark, ["A1 - ANTI-ACID", "A1", "A1 -", None, "E1B-ANTIDIABÉTICOS"])
    got = [tuple(r) for r in df.select(class_id(F.col("v")), class_name(F.col("v"))).collect()]
    assert got == [("A1 ", "ANTI"), ("A1", None), ("A1 ", ""), (None, None), ("E1B", "ANTIDIABÉTICOS")]


def test_tax_id_forms(spark):
    df = one_col(spark, ["191", "", None, "123456789012345", "12.345.678/0001-90", "12345678000190 "])
    masked = [r[0] for r in df.select(mask_tax_id(F.col("v"))).collect()]
    assert masked == ["00.000.000/0001-91", "00.000.000/0000-00", None, "12.345.678/9012-345",
                      "12.345.678/0001-90", "12.345.678/0001-90"]
    again = [r[0] for r in df.select(mask_tax_id(mask_tax_id(F.col("v")))).collect()]
    assert again == masked
    unp = [r[0] for r in df.select(strip_tax_id_punctuation(F.col("v"))).collect()]
    assert unp[4] == "12345678000190" and unp[5] == "12345678000190 "
    roots = [r[0] for r in df.select(company_root(F.col("v"))).collect()]
    assert roots == [None, None, None, "12345678", "12345678", "12345678"]


def test_row_mean(spark):
    vals = [10.0] * 8 + [25.0] * 7
    df = spark.createDataFrame([tuple(vals), tuple([None] + vals[1:]), tuple([None] * 15)],
                               ", ".join(f"{c} double" for c in PRICE_COLUMNS))
    got = [r[0] for r in df.select(array_mean(F.array(*PRICE_COLUMNS))).collect()]
    assert got[0] == pytest.approx(17.0) and got[1] == pytest.approx(17.5) and got[2] is None


def test_prices_and_totals(spark):
    rows = [(100.0, "Sul", dt.date(2023, 5, 1), 2, "Aceito"),
            (100.0, None, dt.date(2024, 5, 1), 1, "Aceito"),
            (100.0, "Sudeste", dt.date(2024, 5, 1), 1, "Aceito"),
            (100.0, "sul", dt.date(2025, 1, 3), 1, "Aceito"),
            (None, "Sul", dt.date(2024, 1, 3), 3, "Cancelado")]
    df = spark.createDataFrame(rows, "p double, r string, d date, q long, s string")
    out = df.select(unit_price(F.col("p"), F.col("r"), F.col("d")).alias("u"), "q", "s")
    out = out.select("u", line_total(F.col("s"), F.col("q"), F.col("u")).alias("t")).collect()
    assert out[0].u == pytest.approx(129.25) and out[0].t == pytest.approx(258.5)
    assert out[1].u == pytest.approx(106.0)
    assert out[2].u == pytest.approx(129.32)
    assert out[3].u is None and out[3].t is None
    assert out[4].u is None and out[4].t == 0.0
    with pytest.raises(Exception, match="no annual adjustment rate"):
        df.select(unit_price(F.col("p"), F.col("r"), F.col("d"), strict=True)).collect()


def test_canonical_status(spark):
    decomposed = unicodedata.normalize("NFD", "Em Aprovação")
    df = one_col(spark, ["Aceito", " CANCELADO ", "cancelado", decomposed, "Pendente  de Aceite", None])
    got = [r[0] for r in df.select(canonical_status(F.col("v"))).collect()]
    assert got == ["Aceito", "Cancelado", "Cancelado", "Em Aprovação", None, None]


def test_repeat_numbering(spark):
    # Made-up lines: order numbers 100, 100, 101, 100 in seq order, plus a redelivered copy.
    rows = [(1, 100), (2, 100), (3, 101), (4, 100), (2, 100)]
    df = spark.createDataFrame(rows, "seq long, order_no long")
    lines = ords.distinct_lines_by_order_no(df)
    got = {r.seq: (r.is_repeat, r.repeat_no, r.new_order_no)
           for r in ords.number_repeats(ords.flag_repeats(lines)).collect()}
    assert got == {1: (False, 0, 100), 2: (True, 1, 101), 3: (False, 0, 101), 4: (True, 2, 102)}


def test_catalog_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("Á", 3), ("Z", 4)], "product string, src_row long") \
        .withColumn("src_file", F.lit("f"))
    assert [r.product for r in cat.sorted_catalog(df).collect()] == ["Z", "b", "Á", None]
