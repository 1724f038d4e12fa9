"""Gold layer: the customer and product dimensions and the sales fact.

Join strategy. All lookups are plain equi-joins. Spark broadcasts a dimension or
the category lookup when its measured size is small and otherwise runs a
sort-merge join, splitting hot products and customers on the fact side. Both
customer-side ERP joins share one normalised key column, so they reuse a single
hash partitioning of the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.cleaning import match_key, prefer_unless_unknown
from ridgeline.operators.history import current_rows
from ridgeline.operators.keys import assign_dense_key

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]

FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def customers_with_erp(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Silver customers left-joined to ERP demographics (and locations).

    Keys compare upper-cased with trailing spaces removed. Adds ``bdate``,
    ``_erp_gen``, ``_demo_matched`` and, with locations, ``cntry`` and
    ``_loc_matched``.
    """
    joined = customers.withColumn("_k", match_key("cst_key")).join(
        demographics.select(
            match_key("cid").alias("_k"),
            "bdate",
            F.col("gen").alias("_erp_gen"),
            F.lit(True).alias("_demo_matched"),
        ),
        "_k",
        "left",
    )
    if locations is not None:
        joined = joined.join(
            locations.select(match_key("cid").alias("_k"), "cntry", F.lit(True).alias("_loc_matched")),
            "_k",
            "left",
        )
    return joined.drop("_k")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with dense surrogate keys.

    Gender is the CRM value unless it is ``n/a`` ignoring case, then the ERP
    value, then ``n/a``. Keys number all rows 1..N by customer id, then the
    remaining columns ascending, NULLs first.
    """
    rows = customers_with_erp(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_unless_unknown("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return assign_dense_key(rows, CUSTOMER_COLUMNS, "customer_key").select("customer_key", *CUSTOMER_COLUMNS)


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product rows left-joined to the category lookup on ``cat_id = id``
    (upper-cased, trailing spaces removed); adds ``cat``, ``subcat``,
    ``maintenance`` and ``_cat_matched``."""
    lookup = categories.select(
        match_key("id").alias("_k"), "cat", "subcat", "maintenance", F.lit(True).alias("_cat_matched")
    )
    return products.withColumn("_k", match_key("cat_id")).join(lookup, "_k", "left").drop("_k")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions with their categories.

    The current-row filter runs before numbering, so keys have no gaps. Keys
    number rows by start date, product number (binary order), product id,
    then category columns, NULLs first.
    """
    rows = products_with_category(current_rows(products, "prd_end_dt"), categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [
        "start_date",
        "product_number",
        "product_id",
        "category",
        "subcategory",
        "maintenance",
        "product_name",
        "category_id",
        "cost",
        "product_line",
    ]
    return assign_dense_key(rows, order, "product_key").select("product_key", *PRODUCT_COLUMNS)


def lookup_product_key(
    sales: DataFrame, dim_products: DataFrame, attrs: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``product_key`` (and dimension ``attrs``) of the current version(s)
    of each line's product number, whatever the order date; unmatched lines
    get NULL."""
    lookup = dim_products.select(match_key("product_number").alias("_pk"), "product_key", *attrs)
    return sales.withColumn("_pk", match_key("sls_prd_key")).join(lookup, "_pk", "left").drop("_pk")


def lookup_customer_key(
    sales: DataFrame, dim_customers: DataFrame, attrs: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``customer_key`` (and dimension ``attrs``) for each line's customer
    id; unmatched lines get NULL."""
    lookup = dim_customers.select(F.col("customer_id").alias("sls_cust_id"), "customer_key", *attrs)
    return sales.join(lookup, "sls_cust_id", "left")


def fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    *,
    product_attrs: tuple[str, ...] = (),
    customer_attrs: tuple[str, ...] = (),
) -> DataFrame:
    """Sales fact: every silver line with its surrogate keys.

    A key matching several dimension rows yields one row per match, and
    orphans keep NULL keys. ``product_attrs`` and ``customer_attrs`` carry
    dimension columns along in the same lookups, so reports need no second
    join of the fact with a dimension.
    """
    keyed = lookup_customer_key(
        lookup_product_key(sales, dim_products, product_attrs), dim_customers, customer_attrs
    )
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_attrs,
        *customer_attrs,
    )


def source_conflict_audit(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each distinct (CRM gender, ERP gender, resolved gender) combination."""
    return (
        customers_with_erp(customers, demographics)
        .select(
            F.col("cst_gndr").alias("crm_gender"),
            F.col("_erp_gen").alias("erp_gender"),
            prefer_unless_unknown("cst_gndr", "_erp_gen").alias("resolved_gender"),
        )
        .distinct()
    )
