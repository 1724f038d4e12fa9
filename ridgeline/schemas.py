"""Fixed schemas of the raw, silver and gold tables.

Schemas are declared, never inferred: a delivered file binds its fields by
position to these columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a flat, all-nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw extracts as delivered by the CRM and the ERP (the bronze layer).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cst_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# The sales table additionally carries the time each line landed.
LANDED_SALES_SCHEMA = T.StructType(
    RAW_SCHEMAS["crm_sales_details"].fields + [T.StructField("landed_at", T.TimestampType())]
)

# Raw tables in load order.
RAW_TABLES = list(RAW_SCHEMAS)

# Delivered file name stem -> raw table it loads.
EXTRACT_TABLES = {
    "crm/cust_info": "crm_cst_info",
    "crm/prd_info": "crm_prd_info",
    "crm/sales_details": "crm_sales_details",
    "erp/cust_az12": "erp_cust_az12",
    "erp/loc_a101": "erp_loc_a101",
    "erp/px_cat_g1v2": "erp_px_cat_g1v2",
}

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_customer": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_product": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp"
    ),
    "crm_sales": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_demographic": _schema("cid string, bdate date, gen string"),
    "erp_location": _schema("cid string, cntry string"),
    "erp_category": _schema("id string, cat string, subcat string, maintenance string"),
}



def with_wide_amounts(schemas: dict[str, T.StructType]) -> dict[str, T.StructType]:
    """Silver schemas with 64-bit sales amounts and prices, and with a load time in
    every table."""
    changed = {}
    for table, schema in schemas.items():
        fields = [T.StructField(f.name, T.LongType() if f.name in ("sls_sales", "sls_price") else f.dataType) for f in schema.fields]
        if "dwh_create_date" not in schema.names:
            fields.append(T.StructField("dwh_create_date", T.TimestampType()))
        changed[table] = T.StructType(fields)
    return changed


# Silver table -> raw table it is cleaned from, in load order.
SILVER_SOURCES = {
    "crm_customer": "crm_cst_info",
    "crm_product": "crm_prd_info",
    "crm_sales": "crm_sales_details",
    "erp_demographic": "erp_cust_az12",
    "erp_location": "erp_loc_a101",
    "erp_category": "erp_px_cat_g1v2",
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}
