"""Hand-derived cases for the cleaning rules, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.functions import cleaning
from ridgeline.plans import silver


def test_customers_keep_newest_record_and_decode(spark):
    rows = [
        # (id, key, first, last, marital, gender, created)
        (1, "CU1", " Ann ", "Lee ", " s", "f ", dt.date(2020, 1, 1)),
        (1, "CU1", "Old", "Lee", "M", "M", dt.date(2019, 1, 1)),
        (2, "CU2", "\tTab", None, "Single", "Female", None),
        (2, "CU2", "Bob", "Ray", "m", "U", dt.date(2018, 5, 5)),
        (3, "CU3", "Zed", "A", None, None, dt.date(2021, 1, 1)),
        (3, "CU3", "Amy", "A", None, None, dt.date(2021, 1, 1)),
        (None, "CU9", "Nil", "Id", "S", "F", dt.date(2021, 1, 1)),
    ]
    raw = spark.createDataFrame(
        rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    )
    got = {r.cst_id: r for r in silver.silver_customers(raw).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].cst_firstname, got[1].cst_lastname, got[1].cst_marital_status, got[1].cst_gndr) == (
        "Ann", "Lee", "Single", "Female")
    # A NULL create date loses to any date.
    assert got[2].cst_firstname == "Bob" and got[2].cst_gndr == "N/A"
    # Equal dates: the record sorting first by its raw columns wins.
    assert got[3].cst_firstname == "Amy" and got[3].cst_marital_status == "N/A"


def test_sales_dates_and_repairs(spark):
    rows = [
        ("SO1", "P", 1, 20210131, 20210230, 0, 50, 2, -10),
        ("SO2", "P", 1, 2021013, 202101311, None, None, 3, 7),
        ("SO3", "P", 1, 20211301, 20210101, 20210101, 9, None, None),
        ("SO4", "P", 1, 20210101, 20210101, 20210101, -4, 0, 0),
        ("SO5", "P", 1, 20210101, 20210101, 20210101, -7, -2, None),
    ]
    raw = spark.createDataFrame(
        rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    )
    got = {r.sls_ord_num: r for r in silver.silver_sales(raw).collect()}
    assert got["SO1"].sls_order_dt == dt.date(2021, 1, 31)
    assert got["SO1"].sls_ship_dt is None and got["SO1"].sls_due_dt is None
    # Repairs read raw values: amount 50, qty 2, price -10 gives 20 and 25.
    assert (got["SO1"].sls_sales, got["SO1"].sls_price) == (20, 25)
    assert got["SO2"].sls_order_dt is None and got["SO2"].sls_ship_dt is None
    assert got["SO2"].sls_sales == 21
    assert got["SO3"].sls_order_dt is None
    # A positive amount survives a NULL quantity or price.
    assert got["SO3"].sls_sales == 9 and got["SO3"].sls_price is None
    assert got["SO4"].sls_sales == 0 and got["SO4"].sls_price is None
    # Division truncates toward zero.
    assert got["SO5"].sls_price == 3


def test_products_end_dates_and_key_split(spark):
    rows = [
        (1, "CA-TE-TE-A1", "Tent", None, "m ", dt.date(2020, 1, 1), dt.date(1999, 1, 1)),
        (2, "CA-TE-TE-A1", "Tent", 5, "x", dt.date(2021, 1, 1), None),
        (3, "CA-TE-TE-A1", "Tent", -3, None, dt.date(2021, 1, 1), None),
        (4, "AB", "Short", 1, "T ", dt.date(2020, 1, 1), None),
    ]
    raw = spark.createDataFrame(
        rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    )
    got = {r.prd_id: r for r in silver.silver_products(raw).collect()}
    assert (got[1].cat_id, got[1].prd_key, got[1].prd_cost, got[1].prd_line) == ("CA_TE", "TE-A1", 0, "Mountain")
    assert got[1].prd_end_dt == dt.date(2020, 12, 31)
    # Equal starts: the earlier id ends the day before its own start.
    assert got[2].prd_end_dt == dt.date(2020, 12, 31)
    assert got[3].prd_end_dt is None and got[3].prd_cost == -3
    assert (got[4].cat_id, got[4].prd_key, got[4].prd_line) == ("AB", "", "Touring")
    assert got[1].dwh_create_date == dt.datetime(2026, 1, 1)


def test_erp_cleaning(spark):
    demo = spark.createDataFrame(
        [("nasCU1", dt.date(2026, 1, 2), " female "), ("NASCU2 ", dt.date(2026, 1, 1), "U"), ("CU3", None, None)],
        "cid string, bdate date, gen string",
    )
    got = silver.silver_demographics(demo).collect()
    assert [(r.cid, r.bdate, r.gen) for r in got] == [
        ("CU1", None, "Female"), ("CU2 ", dt.date(2026, 1, 1), "n/a"), ("CU3", None, "n/a")]
    loc = spark.createDataFrame(
        [("CU-1-2", " usa "), ("CU-3", " germany "), ("CU4", "  "), ("CU5", None), ("CU6", "De")],
        "cid string, cntry string",
    )
    got = silver.silver_locations(loc).collect()
    assert [(r.cid, r.cntry) for r in got] == [
        ("CU12", "United States"), ("CU3", "germany"), ("CU4", "n/a"), ("CU5", "n/a"), ("CU6", "Germany")]


def test_strict_dates_raise(spark):
    raw = spark.createDataFrame([(20210230,)], "d int")
    from ridgeline.functions.cleaning import parse_int_date

    assert raw.select(parse_int_date("d").alias("x")).first().x is None
    try:
        raw.select(parse_int_date("d", strict=True).alias("x")).collect()
    except Exception as exc:
        assert "CANNOT_PARSE" in str(exc) or "DATETIME" in str(exc)
    else:
        raise AssertionError("strict parsing accepted 30 February")


def test_silver_sales_is_map_only(spark):
    raw = spark.createDataFrame([], "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                                "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    plan = silver.silver_sales(raw.where(F.lit(True)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_an_oversized_amount_does_not_stop_the_load(spark):
    row = spark.createDataFrame([(None, 2_000_000, 2_000_000)], "a int, q int, p int")
    assert row.select(cleaning.repair_amount("a", "q", "p").alias("a")).first().a is None
