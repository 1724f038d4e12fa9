"""Every job with reference SQL returns exactly the rows DuckDB computes
from the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from ridgeline import jobs
from ridgeline.plans import reference_sql

from comparison import as_bag, data_dir

RAW_TABLES = [
    "crm_cst_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "extract_lines",
]

# Jobs that write to the warehouse run once per folder in their own test.
WRITING_JOBS = {"load_bronze", "load_silver", "publish_gold"}
NAMES = [n for n in reference_sql.available() if hasattr(jobs, n) and n not in WRITING_JOBS]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.fixture(scope="module")
def connections(spark, scratch):
    made = {name: duck(data_dir(name)) for name in ("sf0.001", "odd")}
    for name, con in made.items():
        for table in reference_sql.STORED:
            path = f"{scratch}/stored/{name}/{table}"
            getattr(jobs, table)(spark, data_dir(name)).write.parquet(path)
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/*.parquet'")
    return made


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, connections, name, folder):
    got = as_bag(getattr(jobs, name)(spark, data_dir(folder)).collect())
    expected = as_bag(connections[folder].execute(reference_sql.statement(name)).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", sorted(WRITING_JOBS))
def test_writing_jobs_match_reference(spark, connections, scratch, name):
    from ridgeline.sources.catalog import Warehouse

    wh = Warehouse(spark, f"{scratch}/wh_{name}", name=f"t_{name}")
    got = as_bag(getattr(jobs, name)(spark, data_dir("sf0.001"), wh).collect())
    expected = as_bag(connections["sf0.001"].execute(reference_sql.statement(name)).fetchall())
    assert got == expected
