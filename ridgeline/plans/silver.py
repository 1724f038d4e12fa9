"""Silver layer: the cleaning jobs, one per raw table.

Each function takes the raw DataFrame and returns the cleaned one. Only the
customer and product jobs shuffle (a window per key); the others are
map-only projections that stay in one codegen stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import cleaning as C
from ridgeline.operators.history import derive_end_dates, latest_per_key

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)


def load_stamp(loaded_at: dt.datetime | None = None) -> Column:
    """A naive UTC load time as a timestamp."""
    return F.lit((loaded_at or DEFAULT_LOADED_AT).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def silver_customers(raw: DataFrame) -> DataFrame:
    """One newest CRM record per customer id, names trimmed, codes decoded.

    Records without an id are dropped. The newest create date wins, a NULL
    date loses to any date, and remaining ties go to the record that sorts
    first by its raw text columns (NULLs first), so exact repeats collapse.
    """
    tie_cols = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    newest = latest_per_key(
        raw.where(F.col("cst_id").isNotNull()),
        ["cst_id"],
        [F.desc_nulls_last("cst_create_date")] + [F.asc_nulls_first(c) for c in tie_cols],
    )
    return newest.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_marital_status", C.MARITAL_CODES, "N/A").alias("cst_marital_status"),
        C.decode_codes("cst_gndr", C.GENDER_CODES, "N/A").alias("cst_gndr"),
        "cst_create_date",
    )


def silver_products(
    raw: DataFrame, loaded_at: dt.datetime | None = None, passthrough: tuple[str, ...] = ()
) -> DataFrame:
    """Every product version, with the key split and end dates rebuilt.

    ``loaded_at`` is a naive UTC time stamped on every row; ``passthrough``
    names extra raw columns to keep after the silver ones.

    Versions of one raw ``prd_key`` (category prefix included) end the day
    before the next version starts, ordered by start date then ``prd_id``;
    the source end date is ignored and the last version stays open.
    """
    with_end = derive_end_dates(raw, ["prd_key"], "prd_start_dt", ["prd_id"], "_derived_end")
    return with_end.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substr(F.col("prd_key"), F.lit(7)).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        C.decode_codes("prd_line", C.PRODUCT_LINE_CODES, "n/a").alias("prd_line"),
        "prd_start_dt",
        F.col("_derived_end").alias("prd_end_dt"),
        load_stamp(loaded_at).alias("dwh_create_date"),
        *passthrough,
    )


SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]


def silver_sales_columns(strict: bool = False, amounts: str = "int") -> list:
    """The silver sales projection over raw sales columns.

    Shared by the batch, incremental and streaming loads so all apply the
    same rules. Amount and price repairs both read raw values, and give ``amounts``.
    """
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        C.parse_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        C.repair_amount(a, q, p, amounts).alias("sls_sales"),
        "sls_quantity",
        C.repair_price(a, q, p, amounts).alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, strict: bool = False, amounts: str = "int") -> DataFrame:
    """Every order line with parsed dates and repaired amount and price.

    Map-only. With ``strict``, an eight-digit value that is no calendar date
    raises instead of becoming NULL.
    """
    return raw.select(*silver_sales_columns(strict, amounts))


def silver_demographics(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """ERP demographics with the ``NAS`` key prefix removed, future birthdates
    dropped and gender spellings unified. No deduplication."""
    as_of = as_of or DEFAULT_AS_OF
    return raw.select(
        C.strip_prefix_any_case("cid", "NAS").alias("cid"),
        C.null_after("bdate", as_of).alias("bdate"),
        C.merge_synonyms("gen", C.ERP_GENDER_SYNONYMS, "n/a").alias("gen"),
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """ERP locations with dashes removed from the key and country names
    standardised. No deduplication."""
    return raw.select(
        C.remove_chars("cid", "-").alias("cid"),
        C.standardize_values("cntry", C.COUNTRY_SYNONYMS, "n/a").alias("cntry"),
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """The ERP category lookup, unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")
