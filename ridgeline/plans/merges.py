"""Incremental loads: customer upserts, product history merges and
exactly-once appends of sales extract files.

Parquet tables have no row-level MERGE, so updates are expressed as
partition overwrites: the stored table is partitioned by a hash bucket of
its key (or by source file), a batch recomputes only the partitions it
touches, and dynamic partition overwrite swaps exactly those. Rerunning a
batch rewrites the same partitions with the same rows, so it is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators.history import latest_per_key
from ridgeline.plans import erasure, silver
from ridgeline.schemas import RAW_SCHEMAS, SILVER_SCHEMAS
from ridgeline.sources import extracts
from ridgeline.sources.catalog import Warehouse

# Hash buckets of the customer id in the stored customer state; a batch
# rewrites only the buckets of the ids it carries.
CUSTOMER_BUCKETS = 64

CUSTOMER_RAW = RAW_SCHEMAS["crm_cst_info"]
CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def _bucket(c: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def newest_records(records: DataFrame) -> DataFrame:
    """The winning raw record per customer id under the silver rules
    (newest date, NULL dates lose, then raw columns ascending, NULLs first).

    The winner of a union is the winner among the winners of its parts, so
    merging batches in any order, or a batch twice, gives the same records.
    """
    return latest_per_key(
        records.where(F.col("cst_id").isNotNull()),
        ["cst_id"],
        [F.desc_nulls_last("cst_create_date")] + [F.asc_nulls_first(c) for c in CUSTOMER_TIES],
    )


def clean_customer_records(records: DataFrame) -> DataFrame:
    """Silver customer columns from winning raw records."""
    return silver.silver_customers(records)


CUSTOMER_STATE_SCHEMA = T.StructType(CUSTOMER_RAW.fields + [T.StructField("bucket", T.IntegerType())])


def customer_upsert(wh: Warehouse, batch: DataFrame, *, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Merge raw customer records into the stored customer state.

    The state keeps each id's winning raw record, partitioned by id bucket.
    Only buckets holding batch ids are recomputed and overwritten. The silver
    customer table is then renewed from the state, and returned.
    """
    spark = wh.spark
    name = wh.ensure_table("silver", "customer_state", CUSTOMER_STATE_SCHEMA, ("bucket",))
    incoming = batch.select(*CUSTOMER_RAW.names).where(F.col("cst_id").isNotNull()).withColumn(
        "bucket", _bucket(F.col("cst_id"), buckets)
    )
    touched = incoming.select("bucket").distinct()
    current = spark.table(name).join(touched, "bucket", "left_semi")
    merged = newest_records(current.unionByName(incoming))
    wh.overwrite_partitions("silver", "customer_state", erasure.without_erased(wh, "silver", "customer_state", merged), CUSTOMER_STATE_SCHEMA)
    erasure.store(wh, "silver", "crm_customer", clean_customer_records(spark.table(name).drop("bucket")), SILVER_SCHEMAS["crm_customer"])
    return wh.read("silver", "crm_customer")


def extract_batch(lines: DataFrame, table: str) -> DataFrame:
    """Well-formed rows of ``table`` in delivered extract lines, with their
    ``file_name`` and ``line_no``."""
    return extracts.typed_rows(extracts.classify(extracts.split_lines(lines)), table)


def merge_product_versions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Raw product versions after upserting ``batch`` by ``prd_id``.

    Within the batch a repeated id keeps the row from the file and line that
    sort last; batch rows replace existing rows with the same id; rows
    without an id are dropped.
    """
    cols = RAW_SCHEMAS["crm_prd_info"].names
    incoming = latest_per_key(
        batch.where(F.col("prd_id").isNotNull()),
        ["prd_id"],
        [F.desc("file_name"), F.desc("line_no")],
    ).select(*cols)
    kept = existing.where(F.col("prd_id").isNotNull()).join(incoming.select("prd_id"), "prd_id", "left_anti")
    return kept.select(*cols).unionByName(incoming)


def product_history_merge(
    wh: Warehouse, start: DataFrame, batch: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Merge a delivered product snapshot into the stored product history.

    Raw versions are kept in bronze (``start`` if the warehouse has none yet). The
    silver table is rebuilt from them, with end dates for every product key.
    Merging a batch again changes nothing. Returns the silver table.
    """
    wh.create_layers()
    raw = RAW_SCHEMAS["crm_prd_info"]
    existing = wh.read("bronze", "crm_prd_info") if wh.find("bronze", "crm_prd_info", raw) else start
    wh.full_refresh("bronze", "crm_prd_info", merge_product_versions(existing, batch), raw)
    history = silver.silver_products(wh.read("bronze", "crm_prd_info"), loaded_at)
    wh.full_refresh("silver", "crm_product", history, SILVER_SCHEMAS["crm_product"])
    return wh.read("silver", "crm_product")


INCREMENTAL_SCHEMA = T.StructType(SILVER_SCHEMAS["crm_sales"].fields + [T.StructField("source_file", T.StringType())])
LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
)


def incremental_sales_load(wh: Warehouse, start: DataFrame, lines: DataFrame) -> DataFrame:
    """Append sales extract files not loaded before to the silver sales table.

    The table is partitioned by ``source_file`` (NULL for the starting rows)
    and a ledger records loaded files. A file's rows are written by
    overwriting its own partition before the ledger row is added, so a
    restart after a stop at any point reloads the file into the same
    partition: no file is lost or doubled. Returns the whole table.
    """
    spark = wh.spark
    wh.create_layers()
    name = wh.ensure_table("silver", "crm_sales_incremental", INCREMENTAL_SCHEMA, ("source_file",))
    ledger = wh.ensure_table("meta", "loaded_sales_files", LEDGER_SCHEMA)
    if spark.table(name).where(F.col("source_file").isNull()).limit(1).count() == 0:
        initial = silver.silver_sales(start).withColumn("source_file", F.lit(None).cast("string"))
        wh.overwrite_partitions("silver", "crm_sales_incremental", initial, INCREMENTAL_SCHEMA)
    seen = spark.table(ledger).select("file_name")
    sent = extracts.classify(extracts.split_lines(lines)).where(F.col("table_name") == "crm_sales_details")
    new = sent.join(seen, "file_name", "left_anti")
    rows = extracts.typed_rows(new, "crm_sales_details")
    rows = rows.select(*silver.silver_sales_columns(), F.col("file_name").alias("source_file"))
    wh.overwrite_partitions("silver", "crm_sales_incremental", rows, INCREMENTAL_SCHEMA)
    # A file counts as loaded also if none of its lines is well formed.
    loaded = new.groupBy("file_name").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("rows"))
    wh.append("meta", "loaded_sales_files", loaded.withColumn("loaded_at", F.current_timestamp()))
    return spark.table(name)
