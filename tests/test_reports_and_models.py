"""Stored totals, recommendations, quarantine and models on the small tables."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline import jobs
from ridgeline.plans import loads, merges, monthly, reports
from ridgeline.sources.catalog import Warehouse
from ridgeline.sources.raw import read_extract_lines, read_raw

from comparison import as_bag, data_dir


@pytest.fixture
def wh(spark, scratch) -> Warehouse:
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/wh_{tag}", name=f"m_{tag}")


def _files(wh: Warehouse) -> dict[str, list[str]]:
    files = wh.read("gold", "monthly_sales").select("month", F.input_file_name().alias("file")).distinct()
    return {r.month: r.files for r in files.groupBy("month").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def _counting_reads(fact: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """The facts, and how many of them have been read so far."""
    read = fact.sparkSession.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(value):
        read.add(1)
        return value

    return fact.withColumn(column, noted.asNondeterministic()(column)), read


def test_only_touched_months_are_renewed(spark, wh):
    source = data_dir("sf0.001")
    start = read_raw(spark, source, "crm_sales_details")
    # Made-up lines: one order has a line in the starting table's month and in the delivery.
    known = start.where("sls_order_dt between 20240301 and 20240331").first()
    line = f"{known.sls_ord_num},A1,1,{known.sls_order_dt},,,20,2,10"
    schema = "file_name string, line_no long, line string"
    nothing = spark.createDataFrame([("crm/sales_details_1.csv", 1, "header")], schema)
    before = {r.month: r for r in monthly.monthly_revenue_increment(wh, start, nothing).collect()}
    stored = _files(wh)
    delivery = spark.createDataFrame([("crm/sales_details_2.csv", 1, "h"), ("crm/sales_details_2.csv", 2, line)], schema)
    for _ in range(2):
        after = {r.month: r for r in monthly.monthly_revenue_increment(wh, start, delivery).collect()}
        month = dt.date(2024, 3, 1)
        assert [r.month for r in after.values() if r.touched] == [month]
        assert (after[month].lines, after[month].orders) == (before[month].lines + 1, before[month].orders)
        assert after[month].revenue == before[month].revenue + 20
        files = _files(wh)
        assert {m for m in files if files[m] != stored[m]} == {month}


def test_monthly_totals_equal_those_computed_afresh(spark, wh):
    source = data_dir("sf0.001")
    start, lines = read_raw(spark, source, "crm_sales_details"), read_extract_lines(spark, source)
    got = monthly.monthly_revenue_increment(wh, start, lines).drop("touched")
    afresh = monthly.monthly_totals(merges.incremental_sales_load(wh, start, lines))
    assert as_bag(got.collect()) == as_bag(afresh.select(got.columns).collect())


def test_quarantine_and_accepted_lines_are_all_lines(spark):
    source = data_dir("sf0.001")
    quarantined = jobs.sales_quarantine(spark, source)
    accepted = jobs.default_warehouse(spark, source).read("silver", "accepted_sales")
    both = accepted.unionByName(quarantined.drop("reasons"))
    assert as_bag(both.collect()) == as_bag(jobs.silver_sales(spark, source).collect())


def test_year_to_date_totals_come_from_one_pass_over_the_sales(spark):
    # Months without sales, a whole year without any, and months whose amounts are all missing.
    rows = [
        ("2021-03-05", 10), ("2021-03-05", 10), ("2021-06-01", 5), ("2022-01-31", 7), ("2022-04-02", None),
        ("2022-12-31", 1), ("2024-02-29", None), ("2024-03-01", 3), ("2025-01-01", 2), ("2025-02-01", 4), ("2025-05-01", 8), (None, 99),
    ]
    fact = spark.createDataFrame(rows, "day string, sales_amount long").select(F.col("day").cast("date").alias("order_date"), "sales_amount")
    counted, read = _counting_reads(fact, "sales_amount")
    got = [(f"{r.month:%Y-%m}", *r[1:]) for r in reports.ytd_revenue(counted).sort("month").collect()]
    assert got == [
        ("2021-03", 20, 20, None),
        ("2021-06", 5, 25, None),
        ("2022-01", 7, 7, None),
        ("2022-04", None, 7, 20),
        ("2022-12", 1, 8, 25),
        ("2024-02", None, None, None),
        ("2024-03", 3, 3, None),
        ("2025-01", 2, 2, None),
        ("2025-02", 4, 6, None),
        ("2025-05", 8, 14, 3),
    ]
    assert 0 < read.value <= len(rows)
    assert reports.ytd_revenue(fact.where("order_date is null")).count() == 0


def _order_lines(spark) -> tuple[DataFrame, dict[str | None, set[int]]]:
    """Lines with repeats, without an order number or without a product, and one order with every product; and the baskets."""
    rng = random.Random(3)
    rows = [(f"SO{n}", rng.choice((1, 1, 2, 3, 5, 8, 9))) for n in range(60) for _ in range(rng.randrange(1, 6))]
    rows += [("SO-all", p) for p in range(1, 20)] * 2 + [(None, 1), (None, 1), (None, 2)] + [("SO-none", None), ("SO1", None), (None, None)]
    found = {}
    for order, product in rows:
        if product is not None:
            found.setdefault(order, set()).add(product)
    return spark.createDataFrame(rows, "order_number string, product_key long"), found


def _together(found: dict[str | None, set[int]]) -> Counter:
    return Counter(pair for order, products in found.items() if order is not None for pair in combinations(sorted(products), 2))
