"""Erase personal data of customers, and keep it erased.

The warehouse stores a list of erased customers. Every load of a table that holds
personal data reads it and writes NULL in place of their values, so a delivery that
still has them doesn't bring them back. A customer who returns stays on the list.
Sales and totals don't change: customers keep their ids, numbers and keys.

Earlier versions of the tables still hold the values. Those of the same run are
deleted. Those of earlier runs are not this run's to delete: ``old_versions`` in the
meta layer names their folders, for whoever runs the warehouse to delete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.cleaning import match_key, strip_prefix_any_case
from ridgeline.sources.catalog import Warehouse

# One mark per erased customer id, and one per customer number that no other customer has.
LIST_SCHEMA = T.StructType([T.StructField("mark", T.StringType())])


def _id_mark(c: str) -> Column:
    return F.concat(F.lit("#"), F.col(c).cast("string"))


def _number_mark(c: Column | str) -> Column:
    return match_key(strip_prefix_any_case(c, "NAS"))


def _record_mark() -> Column:
    """CRM records without an id are known by their number."""
    return F.coalesce(_id_mark("cst_id"), _number_mark("cst_key"))


_RECORD = ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
OLD_VERSIONS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("layer", "table_name", "path")])
# Tables with personal data: what marks a row's customer, and the columns to erase.
PERSONAL = {
    ("bronze", "crm_cst_info"): (_record_mark, _RECORD),
    ("bronze", "erp_cust_az12"): (lambda: _number_mark("cid"), ("bdate", "gen")),
    ("silver", "customer_state"): (_record_mark, _RECORD),
    ("silver", "crm_customer"): (_record_mark, _RECORD),
    ("silver", "erp_demographic"): (lambda: _number_mark("cid"), ("bdate", "gen")),
    ("gold", "dim_customers"): (
        lambda: _id_mark("customer_id"),
        ("first_name", "last_name", "marital_status", "gender", "birthdate"),
    ),
}


def erased_marks(wh: Warehouse) -> DataFrame | None:
    """The list of erased customers, if the warehouse has one."""
    return wh.read("meta", "erased_customers") if wh.find("meta", "erased_customers", LIST_SCHEMA) else None


def _flagged(rows: DataFrame, mark: Column, marks: DataFrame) -> DataFrame:
    listed = marks.select(F.col("mark").alias("_mark"), F.lit(True).alias("_erased"))
    return rows.withColumn("_mark", mark).join(listed, "_mark", "left").withColumn("_erased", F.col("_erased").isNotNull()).drop("_mark")


def _masked(rows: DataFrame, layer: str, table: str, marks: DataFrame) -> DataFrame:
    mark, personal = PERSONAL[layer, table]
    flagged = _flagged(rows, mark(), marks)
    return flagged.select(*(F.when(~F.col("_erased"), F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns))


def _masked_rejects(rejects: DataFrame, marks: DataFrame) -> DataFrame:
    """Rejected lines that name an erased customer become NULL."""
    fields = F.split("line", ",")
    named = F.concat(F.transform(fields, lambda f: _number_mark(f)), F.array(F.concat(F.lit("#"), F.get(fields, F.lit(0)))))
    hits = (
        rejects.where(F.col("file_name").rlike("cust"))
        .select("file_name", "line_no", F.explode(named).alias("mark"))
        .join(marks, "mark", "left_semi").select("file_name", "line_no").distinct().withColumn("_erased", F.lit(True))
    )
    flagged = rejects.join(hits, ["file_name", "line_no"], "left")
    return flagged.select(*(F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c == "line" else F.col(c) for c in rejects.columns))


def without_erased(wh: Warehouse, layer: str, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` for a table, without the values of erased customers."""
    if (layer, table) not in PERSONAL and (layer, table) != ("meta", "extract_rejects"):
        return rows
    marks = erased_marks(wh)
    if marks is None:
        return rows
    return _masked(rows, layer, table, marks) if layer != "meta" else _masked_rejects(rows, marks)


def store(wh: Warehouse, layer: str, table: str, rows: DataFrame, schema: T.StructType) -> int:
    """Replace a table's rows, leaving out values of erased customers."""
    return wh.full_refresh(layer, table, without_erased(wh, layer, table, rows), schema)


def inactive_customers(wh: Warehouse, as_of: dt.date, keep_years: int) -> DataFrame:
    """Silver customers without a record or an order in the last ``keep_years``
    years before ``as_of``. Unknown dates don't count as recent."""
    limit = F.add_months(F.lit(as_of), -12 * keep_years)
    buyers = wh.read("silver", "crm_sales").where(F.col("sls_order_dt") >= limit).select(F.col("sls_cust_id").alias("cst_id"))
    old = F.coalesce(F.col("cst_create_date") < limit, F.lit(True))
    return wh.read("silver", "crm_customer").where(old).join(buyers, "cst_id", "left_anti")


def erase(wh: Warehouse, customers: DataFrame) -> DataFrame:
    """Erase the personal data of silver ``customers`` in every layer.

    Returns the folders of earlier runs that may still hold it and are to be deleted.

    They join the list first, so a run that stops halfway can be repeated. A
    number that another customer has too marks nobody: that customer's ERP data
    stays in bronze and silver, but the erased one's dimension row loses it.
    """
    ids = customers.select("cst_id", "cst_key")
    others = wh.read("silver", "crm_customer").join(ids.select("cst_id"), "cst_id", "left_anti")
    numbers = ids.select(_number_mark("cst_key").alias("mark")).join(others.select(_number_mark("cst_key").alias("mark")), "mark", "left_anti")
    marks = ids.select(_id_mark("cst_id").alias("mark")).union(numbers.where("mark is not null"))
    known = erased_marks(wh)
    wh.full_refresh("meta", "erased_customers", (marks if known is None else marks.union(known)).distinct(), LIST_SCHEMA)
    left = []
    for layer, table in [*PERSONAL, ("meta", "extract_rejects")]:
        if wh.exists(layer, table):
            rows = wh.read(layer, table)
            if "bucket" in rows.columns:
                wh.overwrite_partitions(layer, table, without_erased(wh, layer, table, rows), rows.schema)
            else:
                store(wh, layer, table, rows, rows.schema)
        left += [(layer, table, path) for path in wh.drop_old_versions(layer, table)]
    wh.full_refresh("meta", "old_versions", wh.spark.createDataFrame(left, OLD_VERSIONS_SCHEMA), OLD_VERSIONS_SCHEMA)
    return wh.read("meta", "old_versions")


def customers_with_flag(wh: Warehouse) -> DataFrame:
    """The stored customer dimension, and which of its rows are ``erased``."""
    rows = wh.read("gold", "dim_customers")
    marks = erased_marks(wh)
    if marks is None:
        return rows.withColumn("erased", F.lit(False))
    return _flagged(rows, _id_mark("customer_id"), marks).withColumnRenamed("_erased", "erased")
