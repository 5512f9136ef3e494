"""Each query against its DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from medbuy.operators import catalog, orders, pricing, registry, reports
from medbuy.plans import queries as q
from tests.oracle import assert_same, duck

CASES = {
    "price_list": (q.price_list, catalog.PRICE_LIST_SQL),
    "product_catalog": (q.product_catalog, catalog.PRODUCT_CATALOG_SQL),
    "manufacturer_ids": (q.manufacturer_ids, catalog.MANUFACTURER_IDS_SQL),
    "price_cell_validation": (q.price_cell_validation, catalog.PRICE_CELL_VALIDATION_SQL),
    "catalog_by_barcode": (q.catalog_by_barcode, catalog.CATALOG_BY_BARCODE_SQL),
    "laboratory_product_counts": (q.laboratory_product_counts, catalog.LABORATORY_PRODUCT_COUNTS_SQL),
    "sheet_release_summary": (q.sheet_release_summary, catalog.SHEET_RELEASE_SUMMARY_SQL),
    "scan_registry": (q.scan_registry, registry.SCAN_REGISTRY_SQL),
    "distinct_establishments": (q.distinct_establishments, registry.DISTINCT_ESTABLISHMENTS_SQL),
    "establishments_by_activity": (q.establishments_by_activity, registry.ESTABLISHMENTS_BY_ACTIVITY_SQL),
    "conformed_municipalities": (q.conformed_municipalities, registry.CONFORMED_MUNICIPALITIES_SQL),
    "establishments_with_geography": (q.establishments_with_geography, registry.ESTABLISHMENTS_WITH_GEOGRAPHY_SQL),
    "hospital_registry": (q.hospital_registry, registry.HOSPITAL_REGISTRY_SQL),
    "laboratory_registry": (q.laboratory_registry, registry.LABORATORY_REGISTRY_SQL),
    "hospitals_without_geography": (q.hospitals_without_geography, registry.HOSPITALS_WITHOUT_GEOGRAPHY_SQL),
    "multi_tuple_hospitals": (q.multi_tuple_hospitals, registry.MULTI_TUPLE_HOSPITALS_SQL),
    "hospital_count_by_state": (q.hospital_count_by_state, registry.HOSPITAL_COUNT_BY_STATE_SQL),
    "current_establishments": (q.current_establishments, registry.CURRENT_ESTABLISHMENTS_SQL),
    "establishment_address_history": (q.establishment_address_history, registry.ESTABLISHMENT_ADDRESS_HISTORY_SQL),
    "flag_repeated_orders": (q.flag_repeated_orders, orders.FLAG_REPEATED_ORDERS_SQL),
    "number_repeated_orders": (q.number_repeated_orders, orders.NUMBER_REPEATED_ORDERS_SQL),
    "repeated_orders": (q.repeated_orders, orders.REPEATED_ORDERS_SQL),
    "renumber_collisions": (q.renumber_collisions, orders.RENUMBER_COLLISIONS_SQL),
    "redelivered_order_lines": (q.redelivered_order_lines, orders.REDELIVERED_ORDER_LINES_SQL),
    "suspected_double_orders": (q.suspected_double_orders, orders.SUSPECTED_DOUBLE_ORDERS_SQL),
    "priced_orders": (q.priced_orders, pricing.PRICED_ORDERS_SQL),
    "reprice_rated_years": (q.reprice_rated_years, pricing.PRICED_ORDERS_SQL),
    "first_orders": (q.first_orders, pricing.FIRST_ORDERS_SQL),
    "orders_with_hospital": (q.orders_with_hospital, pricing.ORDERS_WITH_HOSPITAL_SQL),
    "orders_with_price": (q.orders_with_price, pricing.ORDERS_WITH_PRICE_SQL),
    "orders_without_hospital": (q.orders_without_hospital, pricing.ORDERS_WITHOUT_HOSPITAL_SQL),
    "orders_without_product": (q.orders_without_product, pricing.ORDERS_WITHOUT_PRODUCT_SQL),
}
CASES.update({name: (getattr(q, name), sql) for name, sql in reports.REFERENCE_SQL.items()})

ORDERED = {"product_catalog", "first_orders"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), duck(folder), sql, ordered=name in ORDERED)
