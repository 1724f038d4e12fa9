"""Monthly sales totals that follow deliveries.

The totals are stored by month. A delivery renews the months that its new files
touch, from all stored lines of those months, so orders that span deliveries count
once. Other months keep their stored files. A list of counted files says which
months are due, so a run that stops halfway is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators.scratch import Scratch
from ridgeline.plans import merges
from ridgeline.plans.reports import month_of, sum0
from ridgeline.plans.silver import silver_sales_columns
from ridgeline.sources.catalog import Warehouse

TOTALS_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("lines", "orders", "units", "revenue")] + [T.StructField("month", T.DateType())]
)
# The starting lines come from no file and count as the file "".
COUNTED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Lines, distinct orders, units and revenue per order month of silver sales."""
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_of("sls_order_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("sls_ord_num").alias("orders"),
            sum0("sls_quantity").alias("units"),
            sum0("sls_sales").alias("revenue"),
        )
    )


def renew_months(wh: Warehouse) -> None:
    """Bring the stored totals up to date with the stored sales lines."""
    wh.ensure_table("gold", "monthly_sales", TOTALS_SCHEMA, ("month",))
    counted = wh.ensure_table("meta", "counted_sales_files", COUNTED_SCHEMA)
    sales = wh.read("silver", "crm_sales_incremental")
    loaded = wh.read("meta", "loaded_sales_files").select("file_name").union(wh.spark.createDataFrame([("",)], COUNTED_SCHEMA))
    scratch = Scratch(wh.spark)
    due = scratch.store(loaded.join(wh.spark.table(counted), "file_name", "left_anti"))
    if due.isEmpty():
        return
    dated = sales.where(F.col("sls_order_dt").isNotNull()).withColumn("month", month_of("sls_order_dt"))
    new = dated.withColumn("file_name", F.coalesce("source_file", F.lit(""))).join(due, "file_name", "left_semi")
    months = scratch.store(new.select("month").distinct())
    first, last = months.agg(F.min("month"), F.last_day(F.max("month"))).first()
    if first is not None:
        # The limits let the scan skip files without such dates.
        stale = dated.where(F.col("sls_order_dt").between(first, last)).join(months, "month", "left_semi")
        wh.overwrite_partitions("gold", "monthly_sales", monthly_totals(stale), TOTALS_SCHEMA)
    wh.append("meta", "counted_sales_files", due)


def monthly_revenue_increment(wh: Warehouse, start: DataFrame, lines: DataFrame) -> DataFrame:
    """Load a delivery's sales files, and return the stored monthly totals with
    whether the delivery has a line in the month (``touched``)."""
    merges.incremental_sales_load(wh, start, lines)
    renew_months(wh)
    delivered = merges.extract_batch(lines, "crm_sales_details").select(*silver_sales_columns())
    months = delivered.select(month_of("sls_order_dt").alias("month")).distinct().withColumn("touched", F.lit(True))
    return wh.read("gold", "monthly_sales").join(months, "month", "left").select(
        "month", "lines", "orders", "units", "revenue", F.col("touched").isNotNull().alias("touched")
    )
