"""Load jobs: staged refreshes, failures that keep previous rows, reruns
that change nothing, and exactly-once file appends."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ridgeline import jobs
from ridgeline.plans import loads, merges
from ridgeline.sources.catalog import AuditEntry, Warehouse
from ridgeline.sources.raw import read_raw

from comparison import as_bag, data_dir


def _warehouse(spark, scratch) -> Warehouse:
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/wh_{tag}", name=f"t_{tag}")


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


# Made-up delivery: one category file with a CRLF header and one location
# file with a malformed line (too many fields) and a quote kept as data.
GOOD = {
    "erp/px_cat_g1v2_00001.csv": ["ID,CAT,SUBCAT,MAINTENANCE\r", "CA_TE,Camping,Tents,Yes\r", "CL_RO,Climbing,Ropes,\r"],
    "erp/loc_a101_00001.csv": ["CID,CNTRY", "CU-1,\"US", "CU-2,DE,extra", "CU-3, Germany "],
}


def test_bronze_load_reports_and_quarantines(spark, scratch):
    wh = _warehouse(spark, scratch)
    report, _ = loads.load_bronze(spark, wh, _lines(spark, GOOD))
    got = {r.file_name: r for r in report.collect()}
    assert got["erp/loc_a101_00001.csv"].rows_rejected == 1
    assert got["erp/loc_a101_00001.csv"].rows_loaded == 2
    rows = wh.read("bronze", "erp_loc_a101").collect()
    assert sorted((r.cid, r.cntry) for r in rows) == [("CU-1", '"US'), ("CU-3", " Germany ")]
    cats = wh.read("bronze", "erp_px_cat_g1v2").collect()
    assert sorted((r.id, r.maintenance) for r in cats) == [("CA_TE", "Yes"), ("CL_RO", None)]
    rejects = wh.read("meta", "extract_rejects").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(3, "field_count")]
    # A rerun with the same delivery gives the same tables.
    loads.load_bronze(spark, wh, _lines(spark, GOOD))
    assert as_bag(wh.read("bronze", "erp_loc_a101").collect()) == as_bag(rows)


def test_failed_file_keeps_previous_rows(spark, scratch):
    wh = _warehouse(spark, scratch)
    loads.load_bronze(spark, wh, _lines(spark, GOOD))
    # Made-up bad delivery: more malformed lines than allowed.
    bad = {"erp/loc_a101_00002.csv": ["CID,CNTRY"] + [f"CU-{i}" for i in range(12)]}
    with pytest.raises(loads.LoadFailed):
        loads.load_bronze(spark, wh, _lines(spark, bad))
    rows = wh.read("bronze", "erp_loc_a101").collect()
    assert sorted(r.cid for r in rows) == ["CU-1", "CU-3"]
    failed = wh.audit_rows().where("status = 'failed'").collect()
    assert [r.table_name for r in failed] == ["erp_loc_a101"]


def test_strict_silver_failure_records_and_keeps_tables(spark, scratch):
    wh = _warehouse(spark, scratch)
    source = data_dir("sf0.001")
    def raw(table):
        return read_raw(spark, source, table)

    loads.load_silver(spark, wh, raw)
    before = wh.read("silver", "crm_sales").count()
    failures = loads.load_failures(spark, wh, raw).collect()
    statuses = {r.table_name: r.status for r in failures}
    assert statuses == {
        "crm_sales": "failed", "erp_demographic": "skipped", "erp_location": "skipped", "erp_category": "skipped"}
    assert all(r.error_class for r in failures if r.status == "failed")
    assert wh.read("silver", "crm_sales").count() == before


def test_incremental_load_is_exactly_once(spark, scratch):
    wh = _warehouse(spark, scratch)
    source = data_dir("sf0.001")
    start = read_raw(spark, source, "crm_sales_details")
    lines = jobs.read_extract_lines(spark, source)
    first = as_bag(merges.incremental_sales_load(wh, start, lines).collect())
    second = as_bag(merges.incremental_sales_load(wh, start, lines).collect())
    assert first == second
    assert len(first) == start.count() + merges.extract_batch(lines, "crm_sales_details").count()


def test_customer_upsert_is_idempotent(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.create_layers()
    source = data_dir("sf0.001")
    raw = read_raw(spark, source, "crm_cst_info")
    batch = merges.extract_batch(jobs.read_extract_lines(spark, source), "crm_cst_info")
    merges.customer_upsert(wh, raw)
    once = as_bag(merges.customer_upsert(wh, batch).collect())
    twice = as_bag(merges.customer_upsert(wh, batch).collect())
    assert once == twice
    from ridgeline.plans.silver import silver_customers

    union = raw.unionByName(batch.select(*raw.columns))
    assert once == as_bag(silver_customers(union).collect())


def test_a_failed_write_keeps_the_previous_rows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_failed_write", name="failed_write")
    wh.create_layers()
    schema = spark.range(3).schema
    assert wh.full_refresh("silver", "numbers", spark.range(3), schema) == 3
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error("broken row").cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken row"):
        wh.full_refresh("silver", "numbers", broken, schema)
    assert wh.read("silver", "numbers").count() == 3


def test_a_refresh_applies_a_changed_schema(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_schema", name="changed_schema")
    wh.create_layers()
    wh.full_refresh("silver", "numbers", spark.range(3), spark.range(3).schema)
    wider = spark.range(2).withColumn("name", F.lit("x"))
    wh.full_refresh("silver", "numbers", wider, wider.schema)
    assert wh.read("silver", "numbers").columns == ["id", "name"]


def test_overlapping_loads_lose_no_audit_rows(spark, scratch):
    def load(number: int) -> None:
        wh = Warehouse(spark, f"{scratch}/wh_audits", name="audits")
        wh.create_layers()
        for step in range(3):
            wh.append_audit([AuditEntry("silver", f"table_{number}", step, "loaded", step)])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(load, range(4)))
    wh = Warehouse(spark, f"{scratch}/wh_audits", name="audits")
    assert spark.table(wh.audit_table()).count() == 12
