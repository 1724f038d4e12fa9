"""Deliveries from CSV files, resets, schema changes and erasures."""

from __future__ import annotations

import datetime as dt
import pathlib
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline import jobs
from ridgeline.plans import deliveries, erasure, loads, merges
from ridgeline.plans.silver import silver_customers
from ridgeline.schemas import RAW_SCHEMAS, SILVER_SCHEMAS, with_wide_amounts
from ridgeline.sources.catalog import DATA_LAYERS, Warehouse
from ridgeline.sources.csv_files import read_csv_lines
from ridgeline.sources.raw import read_extract_lines, read_raw

from comparison import as_bag, data_dir


@pytest.fixture
def wh(spark, scratch) -> Warehouse:
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/wh_{tag}", name=f"w_{tag}")


def _write(folder: pathlib.Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


# A made-up delivery with all six files.
DELIVERY = {
    "crm/cust_info_00001.csv": "id,key,first,last,status,gender,created\n1,CU1, Ana ,Ruiz,M,F,2024-01-02\n2,CU2,Bo,Å,S,M,2020-01-01",
    "crm/prd_info_00001.csv": "h\r\n7,CA-TE-A1,Tent,5,M ,2020-01-01,\r\n",
    "crm/sales_details_00001.csv": "h\nSO1,A1,1,20250102,20250103,20250110,20,2,10\nSO2,A1,2,20210102,20210103,20210110,10,1,10\n",
    "erp/cust_az12_00001.csv": "h\nNASCU1,1990-01-01,F\nCU2,1980-01-01,M\n",
    "erp/loc_a101_00001.csv": "h\nCU-1,DE\nCU-2,US\n",
    "erp/px_cat_g1v2_00001.csv": "h\nCA_TE,Camping,Tents,Yes\n",
}


def test_lines_keep_their_positions_when_files_are_split(spark, tmp_path):
    long = [f"{i},{'x' * (i % 7)}" for i in range(5000)]
    folder = _write(tmp_path, {"crm/a_1.csv": "\n".join(long), "erp/b_1.csv": "one\r\n\r\nthree\r\n"})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = read_csv_lines(spark, folder).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in rows] == [("crm/a_1.csv", i, t) for i, t in enumerate(long, 1)] + [
        ("erp/b_1.csv", 1, "one\r"), ("erp/b_1.csv", 2, "\r"), ("erp/b_1.csv", 3, "three\r")]


def test_a_folder_of_files_becomes_finished_sales(spark, wh, tmp_path):
    folder = _write(tmp_path, DELIVERY)
    first = as_bag(jobs.csv_folder_warehouse(spark, folder, wh).collect())
    day = dt.date
    assert first == as_bag([
        ("SO1", day(2025, 1, 2), "A1", "Tent", "Camping", "Tents", "CU1", "Ruiz", "Germany", 2, 10, 20),
        ("SO2", day(2021, 1, 2), "A1", "Tent", "Camping", "Tents", "CU2", "Å", "United States", 1, 10, 10),
    ])
    assert as_bag(jobs.csv_folder_warehouse(spark, folder, wh).collect()) == first


def test_bronze_reports_every_file_also_when_a_table_fails(spark, wh, tmp_path):
    folder = _write(tmp_path, DELIVERY | {"erp/loc_a101_00001.csv": "h", "erp/cust_az12_00001.csv": "h\n" + "bad\n" * 11})
    with pytest.raises(loads.LoadFailed) as failure:
        loads.load_bronze(spark, wh, read_csv_lines(spark, folder))
    report = {r.table_name: (r.data_lines, r.rows_loaded, r.status) for r in failure.value.report.collect()}
    assert report["erp_loc_a101"] == (0, 0, "loaded")
    assert report["erp_cust_az12"] == (11, 0, "failed")
    assert wh.read("bronze", "erp_px_cat_g1v2").count() == 1


def test_a_delivery_without_sales_fails_there_and_keeps_what_was(spark, wh, tmp_path):
    loads.warehouse_refresh(spark, wh, read_csv_lines(spark, _write(tmp_path, DELIVERY)))
    lines = read_csv_lines(spark, str(tmp_path)).where("file_name not like 'crm/sales%'")
    got = loads.refresh_report(wh, loads.warehouse_refresh(spark, wh, lines)).collect()
    assert [r.status for r in got] == ["loaded"] * 2 + ["failed"] + ["skipped"] * 12
    assert [r.rows_now for r in got] == [2, 1, 2, 2, 2, 1, 2, 1, 2, 2, 2, 1, 2, 1, 2]


def test_reset_drops_everything_only_on_request(spark, wh, tmp_path):
    lines = read_csv_lines(spark, _write(tmp_path, DELIVERY))
    loads.warehouse_refresh(spark, wh, lines)
    expected = as_bag(wh.objects().collect())
    for layer in DATA_LAYERS:
        parted = "PARTITIONED BY (id)" if layer == "gold" else ""
        spark.sql(f"CREATE TABLE {wh.table(layer, 'left_over')} USING parquet {parted} AS SELECT 1 AS n, 'a b' AS id")
    loads.warehouse_refresh(spark, wh, lines)
    assert wh.objects().where("object_name = 'left_over'").count() == 3
    kept = set(pathlib.Path(wh.root).rglob("*.parquet"))
    loads.warehouse_refresh(spark, wh, lines, reset=True)
    assert kept <= set(pathlib.Path(wh.root).rglob("*.parquet"))
    assert as_bag(wh.objects().collect()) == expected
    audit = wh.table("meta", "load_audit")
    assert spark.table(audit).count() == 45
    # Versions from before a reset are not taken up again.
    wh.reset()
    assert not wh.find("silver", "crm_customer", SILVER_SCHEMAS["crm_customer"])


def test_schemas_change_with_the_refill_or_not_at_all(spark, wh):
    sales = [("SO1", "A1", 1, 20250102, None, None, None, 2_000_000_000, 3)]
    raw = {t: spark.createDataFrame(sales if t == "crm_sales_details" else [], s) for t, s in RAW_SCHEMAS.items()}
    loads.load_silver(spark, wh, raw.__getitem__)
    assert wh.read("silver", "crm_sales").first().sls_sales is None
    wide = with_wide_amounts(SILVER_SCHEMAS)
    broken = raw | {"crm_sales_details": raw["crm_sales_details"].withColumn("sls_quantity", F.raise_error(F.lit("broken")).cast("int"))}
    with pytest.raises(loads.LoadFailed):
        loads.load_silver(spark, wh, broken.__getitem__, schemas=wide)
    assert wh.read("silver", "crm_sales").schema["sls_sales"].dataType.simpleString() == "int"
    for _ in range(2):
        loads.load_silver(spark, wh, raw.__getitem__, schemas=wide)
        assert wh.read("silver", "crm_sales").first().sls_sales == 6_000_000_000
        got = {(r.table_name, r.column_name): tuple(r)[2:] for r in loads.describe_silver(wh).collect()}
        assert got["crm_sales", "sls_sales"] == (7, "bigint", 1, 0)
        assert got["crm_sales", "sls_ship_dt"] == (5, "date", 1, 1)
        assert got["erp_location", "dwh_create_date"] == (3, "timestamp", 0, 0)


def _stored_text(wh: Warehouse, but: tuple[str, ...] = ()) -> str:
    """Everything that any Parquet file of the warehouse holds, leaving out some folders."""
    folders = {p.parent for p in pathlib.Path(wh.root).rglob("*.parquet")} - {pathlib.Path(f.removeprefix("file:")) for f in but}
    return "\n".join(str(r) for f in folders for r in wh.spark.read.parquet(str(f)).collect())


@pytest.mark.parametrize("same_run", [True, False])
def test_erased_values_are_gone_from_every_version_and_stay_away(spark, wh, tmp_path, same_run):
    delivery = dict(DELIVERY)
    delivery["crm/cust_info_00001.csv"] += "\n2,CU2,Bobby,Old,S,M,2019-01-01\n,CU2,Bobert,Older,S,M,\n2,CU2,Boris"
    lines = read_csv_lines(spark, _write(tmp_path, delivery))
    loads.warehouse_refresh(spark, wh, lines)
    before = wh.read("gold", "dim_customers").collect()
    facts = as_bag(wh.read("gold", "fact_sales").collect())
    assert "Bobert" in _stored_text(wh) and "Boris" in _stored_text(wh)
    # The same run deletes its old versions, a later one names them.
    later = wh if same_run else Warehouse(spark, wh.root, wh.name)
    for action in (
        lambda: erasure.erase(later, erasure.inactive_customers(later, dt.date(2026, 1, 1), 2)),
        lambda: erasure.erase(later, erasure.inactive_customers(later, dt.date(2026, 1, 1), 2)),
        lambda: loads.warehouse_refresh(spark, Warehouse(spark, wh.root, wh.name), lines),
    ):
        action()
        rows = {r.customer_id: r for r in erasure.customers_with_flag(later).collect()}
        assert rows[1].erased is False and tuple(rows[1])[:-1] == tuple(next(r for r in before if r.customer_id == 1))
        assert tuple(rows[2]) == (2, 2, "CU2", None, None, "United States", None, None, None, dt.date(2020, 1, 1), True)
        assert as_bag(later.read("gold", "fact_sales").collect()) == facts
        old = [r.path for r in wh.read("meta", "old_versions").collect()]
        assert same_run or all(pathlib.Path(f.removeprefix("file:")).exists() for f in old)
        assert not (same_run and old)
        held = _stored_text(wh, old)
        assert "Ruiz" in held and "1990, 1, 1" in held
        for value in ("Bo", "Older", "1980, 1, 1", "Å"):
            assert value not in held


def test_customer_batches_merge_in_any_order(spark):
    source = data_dir("sf0.001")
    got = jobs.customer_upsert_batches(spark, source).collect()
    runs = [as_bag([tuple(r)[1:] for r in got if r.first_batch == n]) for n in (1, 2)]
    rows = read_raw(spark, source, "crm_cst_info")
    for delivery in ("extract_lines", "next_delivery"):
        rows = rows.union(merges.extract_batch(read_extract_lines(spark, source, delivery), "crm_cst_info").select(*rows.columns))
    assert runs[0] == runs[1] == as_bag(silver_customers(rows).collect())


def test_a_new_session_finds_the_newest_partitions(spark, wh):
    wh.create_layers()
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("part", T.StringType())])
    wh.ensure_table("silver", "parted", schema, ("part",))
    for rows in ([(1, None), (2, "it's a/b"), (3, "c")], [(4, None), (5, "it's a/b")], []):
        assert wh.overwrite_partitions("silver", "parted", spark.createDataFrame(rows, schema), schema) == len(rows)
    want = as_bag([(4, None), (5, "it's a/b"), (3, "c")])
    assert as_bag(wh.read("silver", "parted").collect()) == want
    later = Warehouse(spark, wh.root, f"{wh.name}_later")
    later.create_layers()
    later.ensure_table("silver", "parted", schema, ("part",))
    assert as_bag(later.read("silver", "parted").collect()) == want
    later.reset()
    later.ensure_table("silver", "parted", schema, ("part",))
    assert later.read("silver", "parted").isEmpty()


def test_changes_between_deliveries(spark, tmp_path):
    # Made-up customers and products: one stays, one changes, one goes, one comes.
    old = DELIVERY | {"crm/cust_info_00001.csv": "h\n1,CU1,Ana,Ruiz,M,F,2024-01-02\n2,CU2,Bo,,S,M,2020-01-01\n3,CU3,Cy,Fox,S,M,2020-01-01\n,CU4,No,Id,S,M,"}
    new = old | {
        "crm/cust_info_00001.csv": "h\n1,CU1, Ana,Ruiz,m,F,2024-01-02\n2,CU2,bo,Å,S,M,\n4,CU4,Di,Gil,S,M,2020-01-01",
        "crm/prd_info_00001.csv": "h\n7,CA-TE-A1,Tent,5,M ,2020-01-01,\n7,CA-TE-A1,Tent,6,M ,2020-01-01,\n",
    }
    folders = [tmp_path / "old", tmp_path / "new"]
    for folder in folders:
        folder.mkdir()
    before, after = (read_csv_lines(spark, _write(f, files)) for f, files in zip(folders, (old, new)))
    want = [
        ("crm_customer", 2, "changed", "cst_firstname", "Bo", "bo"),
        ("crm_customer", 2, "changed", "cst_lastname", None, "Å"),
        ("crm_customer", 2, "changed", "cst_create_date", "2020-01-01", None),
        ("crm_customer", 3, "removed", None, None, None),
        ("crm_customer", 4, "added", None, None, None),
        ("crm_product", 7, "changed", "prd_cost", "5", "6"),
    ]
    assert as_bag(deliveries.delivery_changes(before, after).collect()) == as_bag(want)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert as_bag(deliveries.delivery_changes(after, before).collect()) == as_bag([(t, i, swapped[c], n, b, a) for t, i, c, n, a, b in want])
