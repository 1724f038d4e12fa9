"""What a delivery would change, before the warehouse takes it over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.history import latest_per_key
from ridgeline.plans import silver
from ridgeline.plans.merges import extract_batch


def record_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``record_id, change, column_name, old_value, new_value`` between two states
    of a table with unique ``key`` values.

    A record of one state only gives one row, ``removed`` or ``added``, without
    a column. One of both gives a ``changed`` row per column whose text differs;
    NULLs are equal.
    """
    columns = [c for c in new.columns if c not in (key, "dwh_create_date")]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(key).cast("bigint").alias("record_id"), F.struct(*(F.col(c).cast("string").alias(c) for c in columns)).alias(name))

    def value(column: str | None, before, after):
        return F.struct(
            F.lit(column).cast("string").alias("column_name"),
            before.cast("string").alias("old_value"),
            after.cast("string").alias("new_value"),
        )

    pairs = F.array(*(value(c, F.col(f"old.{c}"), F.col(f"new.{c}")) for c in columns))
    differing = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        side(old, "old").join(side(new, "new"), "record_id", "full_outer")
        .select("record_id", change.alias("change"), differing.alias("differing"))
        .withColumn("differing", F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array(value(None, F.lit(None), F.lit(None)))))
        .select("record_id", "change", F.inline("differing"))
    )


def _customers(lines: DataFrame) -> DataFrame:
    return silver.silver_customers(extract_batch(lines, "crm_cst_info"))


def _products(lines: DataFrame) -> DataFrame:
    """Cleaned product versions; of repeated ids the last delivered line counts."""
    rows = extract_batch(lines, "crm_prd_info").where(F.col("prd_id").isNotNull())
    return silver.silver_products(latest_per_key(rows, ["prd_id"], [F.desc("file_name"), F.desc("line_no")]))


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes of customers and product versions from one delivery's extract lines
    to another's, value by value, as the silver tables would hold them."""
    customers = record_changes(_customers(old), _customers(new), "cst_id").select(F.lit("crm_customer").alias("table_name"), "*")
    products = record_changes(_products(old), _products(new), "prd_id").select(F.lit("crm_product").alias("table_name"), "*")
    return customers.union(products)
