"""Load jobs: bronze from delivered extracts, silver from bronze, gold from
silver, and the whole refresh in order, each step recorded in the audit.

Steps run in a fixed order. Each table is staged and then replaced, so a
failure leaves that table and every later one with its previous rows; the
failure is recorded with its error class and message, later steps are
recorded as skipped, and the job then raises :class:`LoadFailed`.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.plans import erasure, gold, silver
from ridgeline.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, RAW_TABLES, SILVER_SCHEMAS, SILVER_SOURCES
from ridgeline.sources import extracts
from ridgeline.sources.catalog import AuditEntry, Warehouse, utc_now


class LoadFailed(RuntimeError):
    """A load step failed; ``entries`` holds every step's audit entry, and
    ``report`` what a bronze load found in each file."""

    def __init__(self, message: str, entries: list[AuditEntry]) -> None:
        super().__init__(message)
        self.entries = entries
        self.report: DataFrame | None = None


def _error_fields(exc: BaseException) -> tuple[str, str | None, str]:
    if isinstance(exc, PySparkException):
        return exc.getCondition() or type(exc).__name__, exc.getSqlState(), str(exc)
    return type(exc).__name__, None, str(exc)


@dataclass
class Step:
    layer: str
    table_name: str
    run: Callable[[], int]


def run_steps(wh: Warehouse, steps: list[Step], *, first_step: int = 1, go_on: bool = False) -> list[AuditEntry]:
    """Run steps in order, appending each outcome to the audit.

    After a failure the remaining steps are recorded as skipped, or run all the
    same with ``go_on``. :class:`LoadFailed` is then raised for the first failure.
    """
    entries: list[AuditEntry] = []
    failed: AuditEntry | None = None
    for number, step in enumerate(steps, start=first_step):
        if failed is not None and not go_on:
            entries.append(AuditEntry(step.layer, step.table_name, number, "skipped"))
            continue
        started = utc_now()
        try:
            rows = step.run()
            entries.append(AuditEntry(step.layer, step.table_name, number, "loaded", rows, started, utc_now()))
        except Exception as exc:
            error_class, state, message = _error_fields(exc)
            entry = AuditEntry(
                step.layer, step.table_name, number, "failed", None, started, utc_now(), error_class, state, message
            )
            entries.append(entry)
            failed = failed or entry
    wh.append_audit(entries)
    if failed is not None:
        raise LoadFailed(f"{failed.layer} load of {failed.table_name} failed: {failed.error_class}", entries)
    return entries


BRONZE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("column", T.StringType()),
    ]
)


def load_bronze(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, max_errors: int = 10, complete: bool = False
) -> tuple[DataFrame, list[AuditEntry]]:
    """Load delivered extract lines into the six bronze tables.

    Lines are parsed once and staged partitioned by target table, so each
    table load reads only its own part. Each table is replaced in full by
    the rows of its files that loaded; a file with more than ``max_errors``
    malformed lines loads nothing, and a table none of whose files loaded
    keeps its previous rows (its step fails). Malformed lines go to the
    ``extract_rejects`` quarantine table. Returns the per-file report and
    the audit entries.

    If a step fails, the other delivered tables still load, and
    :class:`LoadFailed` is then raised with the report. With ``complete`` the
    delivery must have all six tables, and tables after the first failure are
    skipped.
    """
    wh.create_layers()
    parsed_path = wh.staging("bronze", "_parsed")
    extracts.classify(extracts.split_lines(lines)).write.partitionBy("table_name").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    report_rows = extracts.file_report(parsed, max_errors).collect()
    report = spark.createDataFrame([tuple(r) for r in report_rows], BRONZE_REPORT_SCHEMA)
    erasure.store(wh, "meta", "extract_rejects", extracts.rejected(parsed), REJECTS_SCHEMA)

    def loader(table: str) -> Callable[[], int]:
        def run() -> int:
            files = [r for r in report_rows if r["table_name"] == table]
            if not any(r["status"] == "loaded" for r in files):
                raise RuntimeError(f"no file of {table} loaded")
            rows = extracts.loaded_rows(parsed, report, table)
            return erasure.store(wh, "bronze", table, rows, RAW_SCHEMAS[table])

        return run

    delivered = {r["table_name"] for r in report_rows}
    steps = [Step("bronze", t, loader(t)) for t in RAW_TABLES if complete or t in delivered]
    try:
        entries = run_steps(wh, steps, go_on=not complete)
    except LoadFailed as failure:
        failure.report = report
        raise
    finally:
        wh._remove(parsed_path)
    return report, entries


def silver_steps(
    wh: Warehouse,
    raw: Callable[[str], DataFrame],
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
    strict: bool = False,
    schemas: dict[str, T.StructType] = SILVER_SCHEMAS,
) -> list[Step]:
    """The six silver loads, in order, reading raw tables through ``raw``.

    Tables take on ``schemas``: a column ``dwh_create_date`` holds ``loaded_at``,
    and sales amounts are repaired in their declared type.
    """
    amounts = schemas["crm_sales"]["sls_sales"].dataType.simpleString()
    builders: dict[str, Callable[[DataFrame], DataFrame]] = {
        "crm_customer": silver.silver_customers,
        "crm_product": lambda df: silver.silver_products(df, loaded_at),
        "crm_sales": lambda df: silver.silver_sales(df, strict, amounts),
        "erp_demographic": lambda df: silver.silver_demographics(df, as_of),
        "erp_location": silver.silver_locations,
        "erp_category": silver.silver_categories,
    }

    def loader(table: str) -> Callable[[], int]:
        def run() -> int:
            rows = builders[table](raw(SILVER_SOURCES[table]))
            if "dwh_create_date" in schemas[table].names and "dwh_create_date" not in rows.columns:
                rows = rows.withColumn("dwh_create_date", silver.load_stamp(loaded_at))
            return erasure.store(wh, "silver", table, rows, schemas[table])

        return run

    return [Step("silver", t, loader(t)) for t in SILVER_SOURCES]


SILVER_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def load_silver(
    spark: SparkSession,
    wh: Warehouse,
    raw: Callable[[str], DataFrame] | None = None,
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
    strict: bool = False,
    schemas: dict[str, T.StructType] = SILVER_SCHEMAS,
) -> DataFrame:
    """Rebuild the six silver tables (from the bronze tables unless ``raw``
    is given) with the declared ``schemas``; returns one report row per table.
    A table whose load fails keeps its rows and its old schema."""
    wh.create_layers()
    raw = raw or (lambda table: wh.read("bronze", table))
    entries = run_steps(wh, silver_steps(wh, raw, as_of, loaded_at, strict, schemas))
    return spark.createDataFrame(
        [(e.table_name, e.step, e.status, e.row_count) for e in entries], SILVER_REPORT_SCHEMA
    )


def store_bronze(wh: Warehouse, raw: Callable[[str], DataFrame]) -> None:
    """Fill the bronze tables from tables that are typed already."""
    wh.create_layers()
    run_steps(wh, [Step("bronze", t, lambda t=t: erasure.store(wh, "bronze", t, raw(t), RAW_SCHEMAS[t])) for t in RAW_TABLES])


def describe_silver(wh: Warehouse) -> DataFrame:
    """Every column of the stored silver tables, with its type and its NULLs."""
    parts = []
    for table in SILVER_SCHEMAS:
        rows = wh.read("silver", table)
        counts = rows.agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in rows.columns))
        described = F.array(
            *(
                F.struct(
                    F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col("_rows").alias("row_count"), (F.col("_rows") - F.col(f.name)).alias("nulls"),
                )
                for i, f in enumerate(rows.schema.fields, 1)
            )
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(described)))
    return functools.reduce(DataFrame.union, parts)


def fact_view_sql(wh: Warehouse) -> str:
    """SQL of the fact view over the stored dimensions and silver sales."""
    return f"""
        SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
               s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
               s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
        FROM {wh.table("silver", "crm_sales")} s
        LEFT JOIN {wh.table("gold", "dim_products")} p
          ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
        LEFT JOIN {wh.table("gold", "dim_customers")} c
          ON s.sls_cust_id = c.customer_id
    """


GOLD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def gold_steps(wh: Warehouse) -> list[Step]:
    """Store both dimensions, then publish the fact as a view over them.

    Stored dimensions keep their surrogate keys fixed until the next
    publish, so reading the fact twice gives the same rows.
    """
    spark = wh.spark

    def dim_customers() -> int:
        df = gold.dim_customers(
            wh.read("silver", "crm_customer"), wh.read("silver", "erp_demographic"), wh.read("silver", "erp_location")
        )
        return erasure.store(wh, "gold", "dim_customers", df, GOLD_SCHEMAS["dim_customers"])

    def dim_products() -> int:
        df = gold.dim_products(wh.read("silver", "crm_product"), wh.read("silver", "erp_category"))
        return wh.full_refresh("gold", "dim_products", df, GOLD_SCHEMAS["dim_products"])

    def fact_sales() -> int:
        name = wh.publish_view("gold", "fact_sales", fact_view_sql(wh))
        return spark.table(name).count()

    return [
        Step("gold", "dim_customers", dim_customers),
        Step("gold", "dim_products", dim_products),
        Step("gold", "fact_sales", fact_sales),
    ]


def publish_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Publish the gold layer from the stored silver tables; one report row
    per object."""
    wh.create_layers()
    entries = run_steps(wh, gold_steps(wh))
    kinds = {"dim_customers": "table", "dim_products": "table", "fact_sales": "view"}
    return spark.createDataFrame(
        [(e.table_name, kinds[e.table_name], e.row_count) for e in entries], GOLD_REPORT_SCHEMA
    )


REFRESH_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def warehouse_refresh(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
    max_errors: int = 10,
    reset: bool = False,
) -> DataFrame:
    """Run bronze, silver and gold in order from delivered extract lines.

    With ``reset``, and only then, the three layers are first dropped with
    everything in them.

    Returns one row per step. After the first failed step every later step
    is reported skipped (and the tables keep their previous rows); the
    report is returned rather than raised so a scheduler can read it.
    """
    if reset:
        wh.reset()
    wh.create_layers()
    entries: list[AuditEntry] = []
    failed = False
    try:
        _, bronze_entries = load_bronze(spark, wh, lines, max_errors, complete=True)
        entries += bronze_entries
    except LoadFailed as exc:
        entries += exc.entries
        failed = True
    later = silver_steps(wh, lambda t: wh.read("bronze", t), as_of, loaded_at) + gold_steps(wh)
    if failed:
        skipped = [AuditEntry(s.layer, s.table_name, None, "skipped") for s in later]
        wh.append_audit(skipped)
        entries += skipped
    else:
        try:
            entries += run_steps(wh, later)
        except LoadFailed as exc:
            entries += exc.entries
    return spark.createDataFrame(
        [(e.layer, e.table_name, e.status, e.row_count if e.status == "loaded" else None) for e in entries],
        REFRESH_REPORT_SCHEMA,
    )


def refresh_report(wh: Warehouse, steps: DataFrame) -> DataFrame:
    """The rows of :func:`warehouse_refresh` with their position, ``step``, and
    ``rows_now``: what each table or view holds (NULL if it was never loaded)."""
    rows = []
    for number, r in enumerate(steps.collect(), 1):
        held = wh.read(r.layer, r.table_name).count() if wh.exists(r.layer, r.table_name) else None
        rows.append((r.layer, r.table_name, number, r.status, r.row_count, held))
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, step int, status string, row_count bigint, rows_now bigint"
    )


def finished_sales(wh: Warehouse) -> DataFrame:
    """The lines of the published sales fact with product and customer attributes."""
    products = wh.read("gold", "dim_products").select("product_key", "product_number", "product_name", "category", "subcategory")
    customers = wh.read("gold", "dim_customers").select("customer_key", "customer_number", "last_name", "country")
    return (
        wh.read("gold", "fact_sales").join(products, "product_key", "left").join(customers, "customer_key", "left")
        .select("order_number", "order_date", "product_number", "product_name", "category", "subcategory",
                "customer_number", "last_name", "country", "quantity", "price", "sales_amount")
    )


def batch_audit(wh: Warehouse, layer: str) -> DataFrame:
    """The audit rows of this run for ``layer`` plus one batch row (NULL
    table name) spanning them, with the total row count."""
    rows = wh.audit_rows().where(F.col("layer") == F.lit(layer))
    tables = rows.select("layer", "table_name", "status", "row_count", "started_at", "ended_at", "seconds")
    batch = rows.groupBy("layer").agg(
        F.lit(None).cast("string").alias("table_name"),
        F.when(F.bool_and(F.col("status") == "loaded"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ).withColumn(
        "seconds", F.call_function("div", F.unix_micros("ended_at") - F.unix_micros("started_at"), F.lit(1_000_000))
    )
    return tables.unionByName(batch)


def load_audit(
    spark: SparkSession,
    wh: Warehouse,
    raw: Callable[[str], DataFrame],
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Run the silver load once and return the audit rows it appended, plus
    the batch row."""
    load_silver(spark, wh, raw, as_of, loaded_at)
    return batch_audit(wh, "silver")


def load_failures(
    spark: SparkSession,
    wh: Warehouse,
    raw: Callable[[str], DataFrame],
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Run the silver load with strict date parsing and return the steps
    that did not load (failed or skipped) as recorded in the audit.

    The load itself raises after recording; this reads back what it wrote.
    """
    try:
        load_silver(spark, wh, raw, as_of, loaded_at, strict=True)
    except LoadFailed:
        pass
    return (
        wh.audit_rows()
        .where((F.col("layer") == "silver") & (F.col("status") != "loaded"))
        .select("table_name", "step", "status", "error_class", "error_message")
    )
