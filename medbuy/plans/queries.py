"""Ready-to-run queries: each takes a session and the folder holding the four
tables (`purchase_orders`, `price_sheet`, `establishments`, `municipalities`
as Parquet) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medbuy.operators import catalog as cat
from medbuy.operators import orders as ords
from medbuy.operators import history, pricing, quality, registry, reports
from medbuy.operators import equivalents, graph, numbering, price_in_force, profile, purchasing, sampling
from medbuy.plans import inputs as src
from medbuy.storage import work_dir
from medbuy.sources.tables import scan_registry as _scan_registry
from medbuy.sources.tables import table_path
from medbuy.streaming import addresses, corrections, releases


# Catalog and price list -----------------------------------------------------

def price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row typed and cleaned leniently, none dropped."""
    return cat.price_list(src.sheet(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalog ordered by product name, nulls last."""
    return cat.sorted_catalog(src.catalog(spark, folder))


def manufacturer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cat.manufacturer_ids(src.sheet(spark, folder))


def price_cell_validation(spark: SparkSession, folder: str) -> DataFrame:
    return cat.price_cell_problems(src.sheet(spark, folder))


def catalog_by_barcode(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_by_barcode(src.sheet(spark, folder))


def laboratory_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.laboratory_product_counts(src.sheet(spark, folder))


def sheet_release_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cat.sheet_release_summary(src.sheet(spark, folder))


def substance_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.substance_price_stats(src.catalog(spark, folder, extra=["ggrem_code"]))


def bracket_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bracket_price_spread(src.catalog(spark, folder, extra=["sheet_date"]))


def repeated_catalog_eans(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_catalog_eans(src.catalog(spark, folder, extra=["ggrem_code", "sheet_date"]))


def therapeutic_classes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.therapeutic_classes(src.catalog(spark, folder, extra=["ggrem_code"]))


# Registries ------------------------------------------------------------------

def scan_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _scan_registry(spark, table_path(folder, "establishments"))


def distinct_establishments(spark: SparkSession, folder: str) -> DataFrame:
    return registry.distinct_establishments(src.establishments(spark, folder))


def establishments_by_activity(spark: SparkSession, folder: str, prefix: str = "86") -> DataFrame:
    return registry.establishments_by_activity(src.establishments(spark, folder), prefix)


def conformed_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return registry.conformed_municipalities(src.municipalities(spark, folder))


def establishments_with_geography(spark: SparkSession, folder: str) -> DataFrame:
    tuples = registry.distinct_establishments(src.establishments(spark, folder))
    return registry.attach_geography(tuples, src.municipalities(spark, folder))


def hospital_registry(spark: SparkSession, folder: str) -> DataFrame:
    return src.hospitals(spark, folder, masked=True)


def laboratory_registry(spark: SparkSession, folder: str) -> DataFrame:
    return src.laboratories(spark, folder, masked=True)


def hospital_count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return registry.hospital_count_by_state(src.hospitals(spark, folder, masked=True))


def hospitals_without_geography(spark: SparkSession, folder: str) -> DataFrame:
    return registry.hospitals_without_geography(src.establishments(spark, folder), src.municipalities(spark, folder))


def multi_tuple_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    return registry.multi_tuple_hospitals(src.establishments(spark, folder))


def makers_without_registry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.makers_without_registry(src.sheet(spark, folder), src.establishments(spark, folder))


def current_establishments(spark: SparkSession, folder: str) -> DataFrame:
    return registry.current_establishments(src.establishments(spark, folder))


def establishment_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """The address history, built by merging one yearly listing after the other into a new table."""
    return addresses.merge_listings(spark, src.establishments(spark, folder), work_dir(spark, "address-history"))


# Order feed ------------------------------------------------------------------

def flag_repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    lines = ords.distinct_lines_by_order_no(src.orders(spark, folder))
    return ords.flag_repeats(lines).select("seq", "order_no", "is_repeat")


def number_repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    lines = ords.distinct_lines_by_order_no(src.orders(spark, folder))
    return ords.number_repeats(lines).select("seq", "order_no", "repeat_no", "new_order_no")


def repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ords.repeated_orders(src.orders(spark, folder))


def renumber_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ords.renumber_collisions(src.orders(spark, folder))


def redelivered_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ords.redelivered_lines(src.orders(spark, folder))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_summary(src.orders(spark, folder))


def status_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_normalization(src.orders(spark, folder))


def cancellation_rate_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_hospital(src.orders(spark, folder))


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.top_products_by_quantity(src.orders(spark, folder), k)


def monthly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_order_volume(src.orders(spark, folder))


def hospital_only_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hospital_only_product_orders(src.orders(spark, folder), src.sheet(spark, folder))


def suspected_double_orders(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return ords.suspected_double_orders(src.orders(spark, folder), days)


def late_order_lines(spark: SparkSession, folder: str, max_days: int = 2) -> DataFrame:
    return reports.late_order_lines(src.orders(spark, folder), max_days)


def arrival_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.arrival_rate_by_hour(src.orders(spark, folder))


def distinct_buyers_per_product_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_buyers_per_product_approx(src.orders(spark, folder))


# Enrichment and pricing --------------------------------------------------------

def orders_with_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.orders_with_hospital(src.orders(spark, folder), src.hospitals(spark, folder))


def orders_with_price(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.orders_with_price(src.orders(spark, folder), src.catalog(spark, folder))


def orders_without_hospital(spark: SparkSession, folder: str) -> DataFrame:
    hosp = registry.hospitals(src.establishments(spark, folder))
    return pricing.orders_without_hospital(src.orders(spark, folder), hosp)


def orders_without_product(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.orders_without_product(src.orders(spark, folder), src.catalog(spark, folder))


def priced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: renumbered, enriched and priced order lines."""
    return src.priced(spark, folder)


def reprice_with_rates(
    spark: SparkSession, folder: str, regional_rates=None, annual_rates=None, strict: bool = True
) -> DataFrame:
    """Priced orders under caller-given rates; an order year without a rate fails the job when `strict`."""
    kwargs = {"strict": strict}
    if regional_rates is not None:
        kwargs["regional_rates"] = regional_rates
    if annual_rates is not None:
        kwargs["annual_rates"] = annual_rates
    return src.priced(spark, folder, **kwargs)


def reprice_rated_years(spark: SparkSession, folder: str) -> DataFrame:
    """Priced orders under the default rates, without a price in years that have none."""
    return reprice_with_rates(spark, folder, strict=False)


def hospital_price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hospital_price_dispersion(src.priced(spark, folder))


def first_orders(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n priced rows with the lowest renumbered order numbers, ranked."""
    priced = src.priced(spark, folder, first=n)
    order = [F.col(c).asc_nulls_last() for c in ["order_no", "seq"] + [c for c in pricing.PRICED_COLUMNS
                                                                       if c not in ("order_no", "seq")]]
    top = priced.orderBy(*order).limit(n)
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", *pricing.PRICED_COLUMNS)


def spend_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_region_month(src.priced(spark, folder))


def spend_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_hospital(src.priced_line_sums(spark, folder))


def spend_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_product(src.priced_line_sums(spark, folder))


def spend_by_therapeutic_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_therapeutic_class(src.priced(spark, folder), src.catalog(spark, folder))


def spend_by_laboratory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_laboratory(
        src.priced_line_sums(spark, folder), src.catalog(spark, folder), src.laboratories(spark, folder)
    )


def spend_by_state_strategy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_state_strategy(src.priced(spark, folder))


def top_hospitals_by_spend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_hospitals_by_spend(src.priced_line_sums(spark, folder), k)


def annual_adjustment_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.annual_adjustment_impact(src.priced(spark, folder))


def regional_tax_burden(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_tax_burden(src.priced(spark, folder))


def contract_vs_spot_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contract_vs_spot_price(src.priced(spark, folder))


def cumulative_hospital_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_hospital_spend(src.priced(spark, folder))


def hospital_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hospital_monthly_rank(src.priced(spark, folder))


def priced_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return reports.priced_fanout(
        src.priced(spark, folder), src.orders(spark, folder),
        src.hospitals(spark, folder), src.catalog(spark, folder),
    )


def untaxed_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.untaxed_order_rows(src.priced(spark, folder))


def spend_by_company_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_company_group(src.priced(spark, folder))


def lines_without_rate(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.lines_without_rate(src.orders(spark, folder))


# Quality, history and analytics ----------------------------------------------

def order_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid lines and the others as tables under the checkpoint folder; the others' reasons."""
    tables = work_dir(spark, "validated-orders")
    quality.write_validated_lines(src.orders(spark, folder), tables)
    checked = spark.read.schema("seq bigint, reasons array<string>, valid string").parquet(tables)
    return checked.where("valid = 'false'").select("seq", "reasons")


def tax_id_masking(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tax_id_masking(src.orders(spark, folder), src.sheet(spark, folder), src.establishments(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_price_history(cat.price_list(src.sheet(spark, folder)))


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return history.chained_price_index(cat.price_list(src.sheet(spark, folder)))


def chained_price_index_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return history.chained_price_index_by_class(cat.price_list(src.sheet(spark, folder)))


def latest_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The current price table, built by one upsert of every release into a new table."""
    base = work_dir(spark, "latest-prices")
    prices = cat.price_list(src.sheet(spark, folder))
    releases.merge_release(spark, prices, f"{base}/current", f"{base}/listings")
    return releases.read_current(spark, f"{base}/current")


# Batch job and synthetic facts -------------------------------------------------


def draw_hospital_keys(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    return sampling.draw_hospital_keys(src.orders(spark, folder), src.hospitals(spark, folder), seed)


def synthesize_orders(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 0) -> DataFrame:
    return sampling.synthesize_orders(spark, src.hospitals(spark, folder), src.catalog(spark, folder), n=n, seed=seed)


def unique_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return numbering.unique_order_numbers(spark, src.orders(spark, folder))


def priced_orders_one_per_line(spark: SparkSession, folder: str) -> DataFrame:
    return priced_lines_with_match_flags(spark, folder).select(*pricing.ONE_PER_LINE_COLUMNS)


def unpriced_lines_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the one-price-per-line table without a unit price, counted by reason."""
    return pricing.unpriced_line_counts(priced_lines_with_match_flags(spark, folder))


def priced_lines_with_match_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Priced lines with the match flags used to explain unpriced lines."""
    orders = src.orders(spark, folder)
    return pricing.priced_one_per_line(
        orders,
        numbering.unique_order_numbers(spark, orders),
        registry.current_establishments(src.establishments(spark, folder)),
        src.municipalities(spark, folder),
        cat.catalog_by_barcode(src.sheet(spark, folder)),
    )


def _at_price_in_force(spark: SparkSession, folder: str, catalog: DataFrame, **options) -> DataFrame:
    return price_in_force.orders_at_price_in_force(
        src.orders(spark, folder), registry.current_establishments(src.establishments(spark, folder)), src.municipalities(spark, folder), catalog, **options
    )


def orders_at_price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line at the price listed on its order day."""
    return _at_price_in_force(spark, folder, src.catalog(spark, folder, extra=["sheet_date", "ggrem_code"]))


def late_release_corrections(spark: SparkSession, folder: str, release: dt.date = dt.date(2023, 6, 5)) -> DataFrame:
    """Price all lines without one sheet, then apply it as if it came late; the lines it corrects."""
    catalog, path = src.catalog(spark, folder, extra=["sheet_date", "ggrem_code"]), work_dir(spark, "priced-lines")
    corrections.write_priced_lines(spark, _at_price_in_force(spark, folder, catalog.where(F.col("sheet_date") != release)), path)
    return corrections.apply_release(spark, catalog.where(F.col("sheet_date") == release), path)


def abc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each hospital's products in classes A, B and C by their share of its spend."""
    return purchasing.abc_curve(orders_at_price_in_force(spark, folder))


def supply_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Dependence of each ordered substance on its largest manufacturer."""
    catalog = src.catalog(spark, folder, extra=["sheet_date", "ggrem_code"])
    return purchasing.supply_concentration(_at_price_in_force(spark, folder, catalog, keep={"substance": "substance", "maker": "cnpj"}), catalog)


def joint_purchase_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Products that several hospitals of one micro-region ordered in the same month."""
    return purchasing.joint_purchase_candidates(
        src.orders(spark, folder), registry.current_establishments(src.establishments(spark, folder)), src.municipalities(spark, folder)
    )


def spend_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each hospital's change in spend from 2023 to 2024 comes from volume and from prices."""
    return price_in_force.spend_change_drivers(orders_at_price_in_force(spark, folder))


def cheapest_equivalents(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per ordered product, next to that on its cheapest equivalent."""
    products = cat.catalog_by_barcode(src.sheet(spark, folder), extra=("presentation",))
    return equivalents.cheapest_equivalents(src.orders(spark, folder), products)


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.product_identity_clusters(src.sheet(spark, folder))


# Models --------------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and non-null count of every stored column of the four input tables."""
    names = ["purchase_orders", "price_sheet", "establishments", "municipalities"]
    return profile.profile_tables({n: spark.read.parquet(table_path(folder, n)) for n in names})
