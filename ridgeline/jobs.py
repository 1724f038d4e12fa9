"""Job entry points: each takes a session and the folder holding the raw
tables (one Parquet dataset per table) and returns the job's DataFrame.

These are what a scheduler or a notebook calls. They read the delivered
tables, build the star lazily and hand the DataFrame back unexecuted, so the
caller decides whether to write, show or count it. Defaults of the business
parameters (reference date 2026-01-01, load stamp 2026-01-01 00:00 UTC) are
those of :mod:`ridgeline.plans.silver`; the underlying plan functions take
them as arguments.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans import analytics, deliveries, erasure, gold, loads, merges, models, monthly, quality, recommendations, reports
from ridgeline.plans.star import Star
from ridgeline.schemas import SILVER_SCHEMAS, with_wide_amounts
from ridgeline.sources import extracts
from ridgeline.sources.catalog import Warehouse
from ridgeline.sources.csv_files import read_csv_lines
from ridgeline.sources.raw import raw_path, read_extract_lines, read_raw, spread
from ridgeline.streaming import sales as sales_streams


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_dir(spark, source_dir)


# Silver and gold tables.


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).categories


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_sales


def source_conflict_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return gold.source_conflict_audit(star.customers, star.demographics)


# Data quality.


def sales_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    raw = spread(read_raw(spark, source_dir, "crm_sales_details", landed=True))
    return quality.sales_quality_profile(raw, star.dim_products, star.dim_customers)


def customer_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.customer_quality_profile(
        star.raw("crm_cst_info"), star.raw("erp_cust_az12"), star.raw("erp_loc_a101"), star.customers, star.as_of
    )


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store accepted and quarantined order lines in a table each, and return the latter."""
    star = _star(spark, source_dir)
    wh = default_warehouse(spark, source_dir)
    return quality.store_quarantine(wh, star.sales, star.dim_products, star.dim_customers)


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.orphan_sales(star.sales, star.dim_products, star.dim_customers)


def products_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.products_missing_category(star.dim_products, star.categories, star.fact_sales)


def erp_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.erp_duplicate_ids(star.demographics, star.locations, star.categories)


def customer_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.customer_match_coverage(star.customers, star.demographics, star.locations)


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.fact_reconciliation(star.sales, star.fact_sales)


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.product_version_history(star.raw("crm_prd_info"), star.loaded_at)


# Reports.


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.customer_behavior(star.fact_sales, star.dim_customers, star.as_of)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.product_performance(star.fact_sales, star.dim_products)


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_trends(_star(spark, source_dir).fact_sales)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_country(_star(spark, source_dir).fact_with(customer_attrs=("country",)))


def revenue_rollup_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _star(spark, source_dir).fact_with(product_attrs=("category", "subcategory"))
    return reports.revenue_rollup_category(fact)


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _star(spark, source_dir).fact_with(product_attrs=("category",), customer_attrs=("country",))
    return reports.revenue_cube(fact)


def revenue_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    fact = star.fact_with(customer_attrs=("gender", "marital_status", "birthdate"))
    return reports.revenue_by_demographics(fact, star.as_of)


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _star(spark, source_dir).fact_with(customer_attrs=("customer_number", "country"))
    return reports.top_customers_by_country(fact)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _star(spark, source_dir).fact_with(product_attrs=("product_number", "product_name", "category"))
    return reports.top_products_by_category(fact)


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_by_year(_star(spark, source_dir).fact_with(product_attrs=("category",)))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.rfm_segments(star.fact_sales, star.as_of)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_retention(_star(spark, source_dir).fact_sales)


def new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_vs_returning(_star(spark, source_dir).fact_sales)


def order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_gaps(_star(spark, source_dir).fact_sales)


def churned_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.churned_customers(star.fact_with(customer_attrs=("customer_number",)), star.as_of)


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_summary(_star(spark, source_dir).fact_sales)


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_size_distribution(reports.order_summary(_star(spark, source_dir).fact_sales))


def weekday_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_pattern(_star(spark, source_dir).fact_sales)


def ytd_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ytd_revenue(_star(spark, source_dir).fact_sales)


def revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_moving_average(_star(spark, source_dir).fact_sales)


def product_monthly_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_monthly_price(_star(spark, source_dir).fact_sales)


def abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.abc_classes(star.fact_sales, star.dim_products)


def revenue_yoy_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_yoy_by_category(_star(spark, source_dir).fact_with(product_attrs=("category",)))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_change_drivers(_star(spark, source_dir).fact_with(product_attrs=("category",)))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_lead_times(_star(spark, source_dir).sales)


def inactive_products(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.inactive_products(star.fact_sales, star.dim_products, star.as_of)


# Loads and merges. They write to a warehouse: by default a folder under the
# session's warehouse directory named after the source folder, so reruns
# over the same deliveries reuse (and leave unchanged) the same tables.


def default_warehouse(spark: SparkSession, source_dir: str, purpose: str = "") -> Warehouse:
    """The warehouse for deliveries in ``source_dir`` under the session's
    warehouse directory. Jobs that leave it in a special state name a ``purpose``
    and get one of their own."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12] + (f"_{purpose}" if purpose else "")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Warehouse(spark, f"{root}/ridgeline_{tag}", name=f"ridgeline_{tag}")


def load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    try:
        return loads.load_bronze(spark, wh, read_extract_lines(spark, source_dir))[0]
    except loads.LoadFailed as failure:
        # The audit records what failed; the report tells which files did.
        return failure.report


def extract_rejects(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the malformed lines of the delivery in the quarantine table, and return it."""
    wh = warehouse or default_warehouse(spark, source_dir)
    wh.create_layers()
    rejects = extracts.extract_rejects(read_extract_lines(spark, source_dir))
    erasure.store(wh, "meta", "extract_rejects", rejects, loads.REJECTS_SCHEMA)
    return wh.read("meta", "extract_rejects")


def delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the next delivery changes in customers and products against the present one."""
    return deliveries.delivery_changes(read_extract_lines(spark, source_dir), read_extract_lines(spark, source_dir, "next_delivery"))


def load_silver(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    return loads.load_silver(spark, wh, lambda t: read_raw(spark, source_dir, t))


def publish_gold(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    loads.load_silver(spark, wh, lambda t: read_raw(spark, source_dir, t))
    return loads.publish_gold(spark, wh)


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    return loads.warehouse_refresh(spark, wh, read_extract_lines(spark, source_dir))


def load_audit(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    return loads.load_audit(spark, wh, lambda t: read_raw(spark, source_dir, t))


def load_failures(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    return loads.load_failures(spark, wh, lambda t: read_raw(spark, source_dir, t))


def customer_upsert(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the raw customer table, then every delivered customer extract file."""
    wh = warehouse or default_warehouse(spark, source_dir, "upsert")
    wh.create_layers()
    merges.customer_upsert(wh, read_raw(spark, source_dir, "crm_cst_info"))
    batch = merges.extract_batch(read_extract_lines(spark, source_dir), "crm_cst_info")
    return merges.customer_upsert(wh, batch)


def customer_upsert_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table after two deliveries, merged in either order."""
    deliveries = {1: "extract_lines", 2: "next_delivery"}
    results = []
    for first, second in ((1, 2), (2, 1)):
        wh = default_warehouse(spark, source_dir, f"upsert_from_{first}")
        wh.create_layers()
        merges.customer_upsert(wh, read_raw(spark, source_dir, "crm_cst_info"))
        for number in (first, second):
            lines = read_extract_lines(spark, source_dir, deliveries[number])
            merged = merges.customer_upsert(wh, merges.extract_batch(lines, "crm_cst_info"))
        results.append(merged.select(F.lit(first).alias("first_batch"), "*"))
    return results[0].union(results[1])


def csv_folder_warehouse(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a folder of CSV extracts into bronze, silver and gold; returns the
    sales lines with product and customer attributes."""
    wh = warehouse or default_warehouse(spark, folder)
    steps = loads.warehouse_refresh(spark, wh, read_csv_lines(spark, folder)).collect()
    failed = [f"{s.layer}.{s.table_name}" for s in steps if s.status == "failed"]
    if failed:
        raise loads.LoadFailed(f"{failed[0]} did not load from {folder}; the audit has the reason", [])
    return loads.finished_sales(wh)


def warehouse_refresh_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a warehouse from one delivery and then from the next, and report
    the second run: what loaded, failed or was skipped, and what tables hold now."""
    wh = default_warehouse(spark, source_dir, "two_deliveries")
    loads.warehouse_refresh(spark, wh, read_extract_lines(spark, source_dir))
    return loads.refresh_report(wh, loads.warehouse_refresh(spark, wh, read_extract_lines(spark, source_dir, "next_delivery")))


def schema_change(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Move the silver tables to 64-bit amounts and a load time in every table,
    and describe the columns that they then have."""
    wh = warehouse or default_warehouse(spark, source_dir, "wide")
    raw = lambda table: read_raw(spark, source_dir, table)
    loads.load_silver(spark, wh, raw)
    loads.load_silver(spark, wh, raw, schemas=with_wide_amounts(SILVER_SCHEMAS))
    return loads.describe_silver(wh)


def customer_erasure(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 1, 1), keep_years: int = 2, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the warehouse, erase the personal data of customers who have been
    inactive for ``keep_years`` years, and return the customer dimension."""
    wh = warehouse or default_warehouse(spark, source_dir, "erasure")
    loads.store_bronze(wh, lambda table: read_raw(spark, source_dir, table))
    loads.load_silver(spark, wh)
    loads.publish_gold(spark, wh)
    erasure.erase(wh, erasure.inactive_customers(wh, as_of, keep_years))
    return erasure.customers_with_flag(wh)


def product_history_merge(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the delivered product snapshot into the stored product history."""
    wh = warehouse or default_warehouse(spark, source_dir, "products")
    batch = merges.extract_batch(read_extract_lines(spark, source_dir), "crm_prd_info")
    return merges.product_history_merge(wh, read_raw(spark, source_dir, "crm_prd_info"), batch)


def incremental_sales_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or default_warehouse(spark, source_dir)
    return merges.incremental_sales_load(
        wh, read_raw(spark, source_dir, "crm_sales_details"), read_extract_lines(spark, source_dir)
    )


def monthly_revenue_increment(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly sales totals after a delivery, which renews only the months it touches."""
    wh = warehouse or default_warehouse(spark, source_dir)
    start = read_raw(spark, source_dir, "crm_sales_details")
    return monthly.monthly_revenue_increment(wh, start, read_extract_lines(spark, source_dir))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_restatement(read_raw(spark, source_dir, "crm_sales_details", landed=True))


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 10, 1), n: int = 5
) -> DataFrame:
    return recommendations.product_recommendations(_star(spark, source_dir).fact_sales, cutoff, n)


# Analytics.


def sales_margin_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return analytics.sales_margin_asof(star.sales, star.products)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_pairs(_star(spark, source_dir).fact_sales)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.association_rules(_star(spark, source_dir).fact_sales)


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_monthly_customers(_star(spark, source_dir).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(reports.order_summary(_star(spark, source_dir).fact_sales))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(_star(spark, source_dir).sales)


def stratified_sales_sample(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    fact = _star(spark, source_dir).fact_with(product_attrs=("category",))
    return analytics.stratified_sales_sample(fact, fraction, seed)


def copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.copurchase_components(_star(spark, source_dir).fact_sales)


def product_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pagerank(_star(spark, source_dir).fact_sales)


# Streaming. Sinks live in the warehouse of the source folder; progress is
# kept under the session's checkpoint folder (or the warehouse when unset).


def _stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str, str]:
    """The landed sales table (one file or a folder of files), the sink and its checkpoint."""
    wh = default_warehouse(spark, source_dir)
    checkpoints = spark.conf.get("spark.checkpoint.dir", None) or f"{wh.root}/_checkpoints"
    source = raw_path(source_dir, "crm_sales_details")
    return source, f"{wh.root}/stream/{name}", f"{checkpoints.rstrip('/')}/{wh.name}/{name}"


def streaming_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean landed lines into the silver table ``landed_sales``."""
    wh = default_warehouse(spark, source_dir)
    wh.create_layers()
    source, sink, checkpoint = _stream_paths(spark, source_dir, "silver_sales")
    return sales_streams.streaming_silver_sales(spark, source, sink, checkpoint, table=wh.table("silver", "landed_sales"))


def streaming_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, source_dir, "sales_dedup")
    return sales_streams.streaming_sales_dedup(spark, *paths)


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, source_dir, "daily_revenue")
    return sales_streams.streaming_daily_revenue(spark, *paths)


# Models.


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return models.customer_kmeans_segments(star.fact_sales, star.as_of)


def repurchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, _ = models.repurchase_propensity(_star(spark, source_dir).fact_sales)
    return scores


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.revenue_forecast(_star(spark, source_dir).fact_with(product_attrs=("category",)))
