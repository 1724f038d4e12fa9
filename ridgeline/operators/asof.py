"""As-of lookup: cost each sales line with the product version valid on its
order date.

Lines are first aggregated per (product number, order date), so a product
holding a large share of lines is combined map-side and the version lookup
runs once per product-day, not per line. Versions are bounded by the
catalogue and joined by an equi-join on the normalised product number plus
a validity-range filter; the latest start (then larger id) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.cleaning import match_key


def line_days(lines: DataFrame) -> DataFrame:
    """Silver lines with an order date, aggregated per product number and day."""
    q = F.col("sls_quantity")
    return (
        lines.where(F.col("sls_order_dt").isNotNull())
        .groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_sales").alias("revenue"),
            F.count(q).alias("qty_lines"),
            F.sum(q).alias("qty"),
            F.sum(F.when(q.isNotNull(), F.col("sls_sales"))).alias("qty_revenue"),
        )
    )


def version_on(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach ``prd_cost`` of the version valid on each product-day (NULL
    when none is): start <= day <= end (NULL end open), latest start then
    larger ``prd_id`` winning."""
    lookup = versions.select(match_key("prd_key").alias("_pn"), "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost")
    valid = (
        (F.col("_pn") == F.col("product_number"))
        & (F.col("prd_start_dt") <= F.col("order_date"))
        & (F.col("prd_end_dt").isNull() | (F.col("order_date") <= F.col("prd_end_dt")))
    )
    matched = days.join(lookup, valid, "left")
    best = Window.partitionBy("product_number", "order_date").orderBy(
        F.desc_nulls_last("prd_start_dt"), F.desc_nulls_last("prd_id")
    )
    return (
        matched.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_pn", "prd_start_dt", "prd_end_dt")
    )


def margin_by_year(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Gross margin per product number and order year, costing each line
    with the version valid on its order date."""
    costed = version_on(line_days(lines), versions)
    matched = F.col("prd_id").isNotNull()
    per_year = costed.groupBy("product_number", F.year("order_date").cast("int").alias("year")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.coalesce(F.sum(F.when(matched, F.col("qty_lines"))), F.lit(0)).cast("bigint").alias("costed_lines"),
        F.sum(F.when(matched, F.col("qty").cast("bigint") * F.col("prd_cost"))).cast("bigint").alias("cost"),
        F.sum(F.when(matched, F.col("qty_revenue"))).cast("bigint").alias("_costed_revenue"),
    )
    return per_year.withColumn("margin", F.col("_costed_revenue") - F.col("cost")).drop("_costed_revenue")
