"""Data-quality jobs: rule profiles, quarantine, orphans and reconciliation.

Dimension matches are tested against the distinct dimension keys, so a key
matching several dimension rows never multiplies the lines being profiled.
Every profile is one pass over its table with flag sums (partial
aggregation, no shuffle of lines), unpivoted into one row per rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import cleaning as C
from ridgeline.operators.scratch import Scratch
from ridgeline.plans.silver import DEFAULT_AS_OF, SALES_COLUMNS, silver_products, silver_sales_columns
from ridgeline.schemas import SILVER_SCHEMAS
from ridgeline.sources.catalog import Warehouse


def with_match_flags(lines: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add ``_product_matched`` and ``_customer_matched`` to sales lines,
    matched as the fact matches them (product number normalised)."""
    product_keys = (
        dim_products.select(C.match_key("product_number").alias("_pk")).distinct().withColumn("_pm", F.lit(True))
    )
    customer_keys = (
        dim_customers.select(F.col("customer_id").alias("sls_cust_id")).distinct().withColumn("_cm", F.lit(True))
    )
    return (
        lines.withColumn("_pk", C.match_key("sls_prd_key"))
        .join(product_keys, "_pk", "left")
        .join(customer_keys, "sls_cust_id", "left")
        .withColumn("_product_matched", F.coalesce(F.col("_pm"), F.lit(False)))
        .withColumn("_customer_matched", F.coalesce(F.col("_cm"), F.lit(False)))
        .drop("_pk", "_pm", "_cm")
    )


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _profile(flag_counts: DataFrame, rules: list[str]) -> DataFrame:
    """Unpivot a one-row frame of rule counts into (rule, rows)."""
    return flag_counts.unpivot([], rules, "rule", "rows").select(
        "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


SALES_RULES = [
    "order_date_unusable",
    "ship_date_unusable",
    "due_date_unusable",
    "ship_before_order",
    "amount_repaired",
    "price_repaired",
    "quantity_not_positive",
    "unknown_product",
    "unknown_customer",
    "repeated_line",
    "late_landing",
]


def landed_late(order_date: Column, landed_at: Column, hours: int = 72) -> Column:
    """True when a line landed more than ``hours`` after the end of its order
    day (the next day's midnight, UTC)."""
    day_end = F.to_timestamp(F.date_add(order_date, 1))
    return landed_at > day_end + F.make_interval(hours=F.lit(hours))


def sales_quality_profile(
    raw_sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Raw order lines hit by each sales data-quality rule (one row per rule).

    ``raw_sales`` includes ``landed_at``; repeats count each time.
    """
    silver_cols = silver_sales_columns()
    cleaned = raw_sales.select(
        *[F.col(c).alias(f"raw_{c}") for c in SALES_COLUMNS],
        "landed_at",
        *[(F.col(c) if isinstance(c, str) else c) for c in silver_cols],
    )
    flagged = with_match_flags(cleaned, dim_products, dim_customers)
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    counts = flagged.agg(
        _count_if(o.isNull()).alias("order_date_unusable"),
        _count_if(s.isNull()).alias("ship_date_unusable"),
        _count_if(d.isNull()).alias("due_date_unusable"),
        _count_if(o.isNotNull() & s.isNotNull() & (s < o)).alias("ship_before_order"),
        _count_if(~F.col("sls_sales").eqNullSafe(F.col("raw_sls_sales"))).alias("amount_repaired"),
        _count_if(~F.col("sls_price").eqNullSafe(F.col("raw_sls_price"))).alias("price_repaired"),
        _count_if(F.col("raw_sls_quantity").isNull() | (F.col("raw_sls_quantity") <= 0)).alias("quantity_not_positive"),
        _count_if(~F.col("_product_matched")).alias("unknown_product"),
        _count_if(~F.col("_customer_matched")).alias("unknown_customer"),
        _count_if(o.isNotNull() & landed_late(o, F.col("landed_at"))).alias("late_landing"),
    )
    # Copies beyond the first of each identical raw line (all columns).
    repeats = (
        raw_sales.groupBy(*SALES_COLUMNS, "landed_at")
        .count()
        .agg(F.sum(F.col("count") - 1).cast("bigint").alias("repeated_line"))
    )
    profile = _profile(counts, [r for r in SALES_RULES if r != "repeated_line"])
    return profile.unionByName(_profile(repeats, ["repeated_line"]))


CUSTOMER_RULES = [
    "null_customer_id",
    "superseded_record",
    "padded_name",
    "undecodable_marital",
    "undecodable_gender",
    "future_birthdate",
    "unknown_gender_erp",
    "unmatched_demographic",
    "unmatched_location",
    "blank_country",
]


def _padded(c: str) -> Column:
    return F.col(c).startswith(" ") | F.col(c).endswith(" ")


def customer_quality_profile(
    raw_customers: DataFrame,
    raw_demographics: DataFrame,
    raw_locations: DataFrame,
    customers: DataFrame,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Customer-side records hit by each data-quality rule, across the CRM
    and both ERP tables; ``customers`` is the silver customer table."""
    as_of = as_of or DEFAULT_AS_OF
    crm = raw_customers.agg(
        _count_if(F.col("cst_id").isNull()).alias("null_customer_id"),
        (F.count("cst_id") - F.count_distinct("cst_id")).cast("bigint").alias("superseded_record"),
        _count_if(F.coalesce(_padded("cst_firstname") | _padded("cst_lastname"), F.lit(False))).alias("padded_name"),
        _count_if(C.decode_codes("cst_marital_status", C.MARITAL_CODES, "N/A") == "N/A").alias("undecodable_marital"),
        _count_if(C.decode_codes("cst_gndr", C.GENDER_CODES, "N/A") == "N/A").alias("undecodable_gender"),
    )
    known = customers.select(C.match_key("cst_key").alias("_k")).distinct().withColumn("_known", F.lit(True))
    demo = raw_demographics.select(
        C.match_key(C.strip_prefix_any_case("cid", "NAS")).alias("_k"),
        "bdate",
        C.merge_synonyms("gen", C.ERP_GENDER_SYNONYMS, "n/a").alias("gen"),
    ).join(known, "_k", "left")
    erp_demo = demo.agg(
        _count_if(F.col("bdate") > F.lit(as_of)).alias("future_birthdate"),
        _count_if(F.col("gen") == "n/a").alias("unknown_gender_erp"),
        _count_if(F.col("_known").isNull()).alias("unmatched_demographic"),
    )
    loc = raw_locations.select(
        C.match_key(C.remove_chars("cid", "-")).alias("_k"),
        C.standardize_values("cntry", C.COUNTRY_SYNONYMS, "n/a").alias("cntry"),
    ).join(known, "_k", "left")
    erp_loc = loc.agg(
        _count_if(F.col("_known").isNull()).alias("unmatched_location"),
        _count_if(F.col("cntry") == "n/a").alias("blank_country"),
    )
    return (
        _profile(crm, CUSTOMER_RULES[:5])
        .unionByName(_profile(erp_demo, CUSTOMER_RULES[5:8]))
        .unionByName(_profile(erp_loc, CUSTOMER_RULES[8:]))
    )


# Quarantine reasons, in the order they are listed on a line.
QUARANTINE_REASONS = [
    "no_order_date",
    "unknown_product",
    "unknown_customer",
    "no_amount",
    "no_quantity",
    "ship_before_order",
]


def quarantine_reasons(flagged: DataFrame) -> Column:
    """The array of reasons a flagged silver line fails validation."""
    o, s = F.col("sls_order_dt"), F.col("sls_ship_dt")
    conditions = {
        "no_order_date": o.isNull(),
        "unknown_product": ~F.col("_product_matched"),
        "unknown_customer": ~F.col("_customer_matched"),
        "no_amount": F.col("sls_sales").isNull() | (F.col("sls_sales") <= 0),
        "no_quantity": F.col("sls_quantity").isNull() | (F.col("sls_quantity") <= 0),
        "ship_before_order": o.isNotNull() & s.isNotNull() & (s < o),
    }
    return F.array_compact(F.array(*[F.when(conditions[r], F.lit(r)) for r in QUARANTINE_REASONS]))


QUARANTINE_SCHEMA = T.StructType([*SILVER_SCHEMAS["crm_sales"].fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def store_quarantine(wh: Warehouse, sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Store accepted lines as silver table ``accepted_sales`` and the others, with
    their ``reasons``, as ``sales_quarantine`` beside the audit. Returns the latter."""
    wh.create_layers()
    flagged = with_match_flags(sales, dim_products, dim_customers)
    scratch = Scratch(wh.spark)
    # Stored once, so that both tables come from the same check.
    checked = scratch.store(flagged.select(*SALES_COLUMNS, quarantine_reasons(flagged).alias("reasons")))
    wh.full_refresh("silver", "accepted_sales", checked.where(F.size("reasons") == 0), SILVER_SCHEMAS["crm_sales"])
    wh.full_refresh("meta", "sales_quarantine", checked.where(F.size("reasons") > 0), QUARANTINE_SCHEMA)
    scratch.drop(checked)
    return wh.read("meta", "sales_quarantine")


def orphan_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Raw product and customer keys of lines matching no dimension row, with
    line counts and revenue; keys are reported exactly as stored."""
    flagged = with_match_flags(sales, dim_products, dim_customers)
    kinds = F.array(
        F.when(~F.col("_product_matched"), F.struct(F.lit("product").alias("kind"), F.col("sls_prd_key").alias("raw_key"))),
        F.when(
            ~F.col("_customer_matched"),
            F.struct(F.lit("customer").alias("kind"), F.col("sls_cust_id").cast("string").alias("raw_key")),
        ),
    )
    exploded = flagged.select(F.explode(F.array_compact(kinds)).alias("o"), "sls_sales")
    return exploded.groupBy(F.col("o.kind").alias("kind"), F.col("o.raw_key").alias("raw_key")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue")
    )


def products_missing_category(dim_products: DataFrame, categories: DataFrame, fact: DataFrame) -> DataFrame:
    """Current products whose category id has no category row, with their
    fact line counts."""
    ids = categories.select(C.match_key("id").alias("_k")).distinct()
    missing = dim_products.withColumn("_k", C.match_key("category_id")).join(
        ids, "_k", "left_anti"
    )
    lines = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(F.count(F.lit(1)).alias("_lines"))
    return missing.join(lines, "product_key", "left").select(
        "product_key", "product_number", "category_id",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def erp_duplicate_ids(demographics: DataFrame, locations: DataFrame, categories: DataFrame) -> DataFrame:
    """ERP ids (normalised) occurring more than once after cleaning, with
    their row count and number of distinct full rows."""

    def dupes(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return (
            df.groupBy(C.match_key(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*df.columns)).alias("variants"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "id", "rows", "variants")
        )

    return (
        dupes(demographics, "erp_demographic", "cid")
        .unionByName(dupes(locations, "erp_location", "cid"))
        .unionByName(dupes(categories, "erp_category", "id"))
    )


def customer_match_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How many silver customers find ERP demographic and location rows, and
    how many dimension rows the left joins produce."""
    demo = demographics.groupBy(C.match_key("cid").alias("_k")).agg(F.count(F.lit(1)).alias("_d"))
    loc = locations.groupBy(C.match_key("cid").alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    per = (
        customers.select(C.match_key("cst_key").alias("_k"))
        .join(demo, "_k", "left")
        .join(loc, "_k", "left")
        .select(F.coalesce(F.col("_d"), F.lit(0)).alias("d"), F.coalesce(F.col("_l"), F.lit(0)).alias("l"))
    )
    d, l = F.col("d"), F.col("l")
    return per.agg(
        F.count(F.lit(1)).alias("customers"),
        _count_if(d > 0).alias("with_demographics"),
        _count_if(l > 0).alias("with_location"),
        _count_if((d > 0) & (l > 0)).alias("with_both"),
        _count_if((d == 0) & (l == 0)).alias("with_neither"),
        _count_if((d > 1) | (l > 1)).alias("multi_matched"),
        F.coalesce(F.sum(F.greatest(d, F.lit(1)) * F.greatest(l, F.lit(1))), F.lit(0)).cast("bigint").alias("dimension_rows"),
    )


def fact_reconciliation(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Line counts and revenue of the fact against the silver lines, in one
    pass over both."""
    both = sales.select(
        F.lit(False).alias("_fact"),
        F.col("sls_sales").alias("_amount"),
        F.lit(False).alias("_np"),
        F.lit(False).alias("_nc"),
    ).unionByName(
        fact.select(
            F.lit(True).alias("_fact"),
            F.col("sales_amount").alias("_amount"),
            F.col("product_key").isNull().alias("_np"),
            F.col("customer_key").isNull().alias("_nc"),
        )
    )
    is_fact = F.col("_fact")
    agg = both.agg(
        _count_if(~is_fact).alias("silver_lines"),
        F.sum(F.when(~is_fact, F.col("_amount"))).cast("bigint").alias("silver_revenue"),
        _count_if(is_fact).alias("fact_lines"),
        F.sum(F.when(is_fact, F.col("_amount"))).cast("bigint").alias("fact_revenue"),
        _count_if(is_fact & F.col("_np")).alias("null_product_key"),
        _count_if(is_fact & F.col("_nc")).alias("null_customer_key"),
    )
    return agg.select(
        "*",
        (F.col("fact_lines") - F.col("silver_lines")).alias("extra_lines"),
        (F.col("fact_revenue") - F.col("silver_revenue")).alias("extra_revenue"),
    )


def product_version_history(raw_products: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Per product number: versions, category ids, start range, tied starts,
    first and last cost, current rows and source end dates before start."""
    marked = raw_products.select(
        "*",
        F.col("prd_key").alias("_raw_key"),
        (F.col("prd_end_dt") < F.col("prd_start_dt")).alias("_end_before_start"),
    )
    versions = silver_products(marked, loaded_at, passthrough=("_raw_key", "_end_before_start"))
    tied = F.count(F.lit(1)).over(Window.partitionBy("_raw_key", "prd_start_dt"))
    versions = versions.withColumn("_tied", F.when(tied > 1, 1).otherwise(0))
    order = F.struct("prd_start_dt", "prd_id")
    return versions.groupBy(F.col("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("cat_id").alias("category_ids"),
        F.min("prd_start_dt").alias("first_start"),
        F.max("prd_start_dt").alias("last_start"),
        F.sum("_tied").cast("bigint").alias("tied_starts"),
        F.min_by("prd_cost", order).alias("first_cost"),
        F.max_by("prd_cost", order).alias("last_cost"),
        _count_if(F.col("prd_end_dt").isNull()).alias("current_rows"),
        _count_if(F.col("_end_before_start")).alias("source_end_before_start"),
    )
