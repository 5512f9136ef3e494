"""Prices by order day, the change of spend between years, and cheaper equivalents."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from medbuy.operators import price_in_force as pif
from medbuy.operators import registry
from medbuy.plans import inputs as src
from medbuy.plans import queries as q
from medbuy.storage import work_dir
from medbuy.streaming import corrections

DAY = dt.date(2024, 1, 1)


def test_in_force_equals_a_search_of_all_listings(spark):
    rng = random.Random(6)
    day = lambda: DAY + dt.timedelta(rng.randrange(60))
    listings = [(rng.choice("abc"), day(), i % 4, i) for i in range(40)] + [(None, DAY, 0, 99)]
    events = [(rng.choice("abcd"), day()) for _ in range(400)] + [("a", None), (None, DAY)]  # few keys, many events
    got = pif.in_force(spark.createDataFrame(events, "k string, d date"), spark.createDataFrame(listings, "k string, since date, file int, row int"),
                       "k", "d", "since", ["file", "row"]).collect()
    expected = {}
    for k, d in events:
        known = [(s, f, r) for key, s, f, r in listings if key == k and k and d and s <= d]
        if known:
            expected[k, d] = max(known)
    assert len(got) == len(expected) and {(r.k, r.d): tuple(r.row)[1:] for r in got} == expected


def test_new_release_changes_no_earlier_line(spark, small_dir):
    catalog = src.catalog(spark, small_dir, extra=["sheet_date", "ggrem_code"])
    current = registry.current_establishments(src.establishments(spark, small_dir))

    def priced(listings):
        rows = pif.orders_at_price_in_force(src.orders(spark, small_dir), current, src.municipalities(spark, small_dir), listings)
        return rows.where(f"order_date < '{cut}'")

    cut = sorted(r.sheet_date for r in catalog.select("sheet_date").distinct().collect())[-3]
    before, after = priced(catalog.where(catalog.sheet_date < cut)), priced(catalog)
    assert before.where("list_price is not null").count() > 0
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_sheet_corrects_the_lines_it_covers(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    catalog = src.catalog(spark, folder, extra=["sheet_date", "ggrem_code"])
    current = registry.current_establishments(src.establishments(spark, folder))
    priced = lambda listings: pif.orders_at_price_in_force(src.orders(spark, folder), current, src.municipalities(spark, folder), listings)
    late = sorted(r.sheet_date for r in catalog.select("sheet_date").distinct().collect())[3]
    path = work_dir(spark, "corrections-test")
    before, after = priced(catalog.where(catalog.sheet_date != late)), priced(catalog)
    corrections.write_priced_lines(spark, before, path)
    changes = {r.seq: r for r in corrections.apply_release(spark, catalog.where(catalog.sheet_date == late), path).collect()}
    table = corrections.read_priced_lines(spark, path).select(after.columns)
    assert table.exceptAll(after).isEmpty() and after.exceptAll(table).isEmpty()
    old, new = ({r.seq: r for r in rows.collect()} for rows in (before, after))
    assert set(changes) == {i for i in new if (new[i].sheet_date, new[i].ggrem_code) != (old[i].sheet_date, old[i].ggrem_code)} != set()
    for i, r in changes.items():
        assert (r.old_sheet_date, r.old_list_price, r.old_total_price, r.list_price, r.total_price) == (
            old[i].sheet_date, old[i].list_price, old[i].total_price, new[i].list_price, new[i].total_price)
    assert corrections.apply_release(spark, catalog.where(catalog.sheet_date == late), path).isEmpty()


def test_indices_multiply_to_the_change_in_spend(spark, small_dir):
    rows = [r for r in q.spend_change_drivers(spark, small_dir).collect() if r.volume_index is not None]
    assert rows
    for r in rows:
        assert r.volume_index * r.price_index == pytest.approx(r.comparable_2024 / r.comparable_2023)


def test_cheapest_equivalent_never_costs_more(spark, small_dir):
    rows = q.cheapest_equivalents(spark, small_dir).collect()
    assert all(r.cheapest_spend <= r.spend for r in rows)
    assert all(r.cheapest_spend == r.spend for r in rows if r.cheapest_ean == r.ean)
