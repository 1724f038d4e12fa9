"""Sales reports over the star schema.

All reports aggregate the fact first and only then join or window the
aggregated rows, so shuffles carry partial aggregates rather than fact
lines, and windows run over one row per product, customer or month. Hot
products or customers are combined map-side by the partial aggregation.
Whole-table totals are scalar subqueries (one row), never cross joins, and
global orders over customer- or product-sized tables go through
:func:`ridgeline.operators.keys.ordered_prefix` instead of a single-partition
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.keys import ordered_prefix, rows_below
from ridgeline.operators.scratch import Scratch
from ridgeline.plans.silver import silver_sales_columns

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def sum0(c: str) -> Column:
    """Sum ignoring NULLs, 0 when nothing counts."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def total(c: str) -> Column:
    """Sum ignoring NULLs (NULL when nothing counts)."""
    return F.sum(c).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is NULL or 0."""
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _as_of(as_of: dt.date | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF)


def customer_behavior(fact: DataFrame, dim_customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer: orders, products, units, revenue, average order value,
    first and last order date and days since the last order.

    Customers without facts get zeros; facts without a customer form one
    NULL-key row, so totals reconcile with the fact.
    """
    per_key = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("product_key").alias("products"),
        sum0("quantity").alias("units"),
        sum0("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    dims = dim_customers.select("customer_key", "customer_number", "country")
    rows = dims.join(per_key, "customer_key", "full")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint")
    return rows.select(
        "customer_key",
        "customer_number",
        "country",
        orders.alias("orders"),
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        revenue.alias("revenue"),
        ratio(revenue, orders).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff(_as_of(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
    )


def product_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product: orders, units, revenue, share of total revenue and rank
    by revenue within its category (ties share a rank)."""
    per_key = fact.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("orders"),
        sum0("quantity").alias("units"),
        sum0("sales_amount").alias("revenue"),
    )
    # Stored, so that the sales are read once for the products and their total.
    per_key = Scratch(fact.sparkSession).store(per_key)
    grand_total = per_key.agg(F.sum("revenue")).scalar()
    dims = dim_products.select("product_key", "product_number", "category")
    rows = dims.join(per_key, "product_key", "full").select(
        "product_key",
        "product_number",
        "category",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
    )
    by_category = Window.partitionBy("category").orderBy(F.desc("revenue"))
    # Ranks only among real products; the NULL-key row gets none.
    rank = F.when(F.col("product_key").isNotNull(), F.rank().over(by_category))
    ranked_products = rows.where(F.col("product_key").isNotNull()).withColumn("category_rank", rank)
    orphan_row = rows.where(F.col("product_key").isNull()).withColumn("category_rank", F.lit(None).cast("int"))
    return ranked_products.unionByName(orphan_row).select(
        "product_key",
        "product_number",
        "category",
        "orders",
        "units",
        "revenue",
        ratio(F.col("revenue"), grand_total).alias("revenue_share"),
        F.col("category_rank").cast("int").alias("category_rank"),
    )


def _monthly(dated: DataFrame, *aggs: Column) -> DataFrame:
    return dated.groupBy(month_of("order_date").alias("month")).agg(*aggs)


def sales_trends(fact: DataFrame) -> DataFrame:
    """Per month with dated sales: orders, customers, units, revenue, running
    revenue and change from the previous month with sales."""
    monthly = _monthly(
        fact.where(F.col("order_date").isNotNull()),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        total("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
    )
    # One row per month: a small single-partition window.
    w = Window.orderBy("month")
    return monthly.select(
        "month",
        "orders",
        "customers",
        "units",
        "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("bigint").alias("revenue_change"),
    )


def revenue_by_country(fact_with_country: DataFrame) -> DataFrame:
    """Revenue, orders, buying customers, units and revenue share per customer
    country; facts without a customer or country fall in the NULL row."""
    per = fact_with_country.groupBy("country").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        total("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
    )
    # One row per country: a small single-partition window, and one read of the sales.
    grand_total = F.sum("revenue").over(Window.partitionBy())
    return per.select("country", "orders", "customers", "units", "revenue",
                      ratio(F.col("revenue"), grand_total).alias("revenue_share"))


def revenue_rollup_category(fact_with_category: DataFrame) -> DataFrame:
    """Revenue by category and subcategory with category subtotals and a
    grand total; ``level`` tells subtotals (1, 0) from NULL values (2)."""
    rolled = fact_with_category.rollup("category", "subcategory").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("order_number").alias("orders"),
        total("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "category", "subcategory", "orders", "units", "revenue")


def revenue_cube(fact_with_country_category: DataFrame) -> DataFrame:
    """Lines, units and revenue for every subset of {order year, country,
    category}; ``grouping`` is 4*year + 2*country + 1*category rolled up."""
    rows = fact_with_country_category.withColumn("year", F.year("order_date").cast("int"))
    cubed = rows.cube("year", "country", "category").agg(
        F.grouping_id("year", "country", "category").alias("grouping"),
        F.count(F.lit(1)).alias("lines"),
        total("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
    )
    return cubed.select(F.col("grouping").cast("int").alias("grouping"), "year", "country", "category",
                        "lines", "units", "revenue")


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Whole years from ``birthdate`` to ``as_of`` (birthday not yet reached
    in the final year does not count)."""
    not_yet = (F.month(as_of) < F.month(birthdate)) | (
        (F.month(as_of) == F.month(birthdate)) & (F.dayofmonth(as_of) < F.dayofmonth(birthdate))
    )
    return F.year(as_of) - F.year(birthdate) - F.when(not_yet, 1).otherwise(0)


# Age bands: (upper bound exclusive, label); older than all bounds is "65+".
AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def revenue_by_demographics(fact_with_customer: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Revenue and buyers by gender, marital status and age band at ``as_of``."""
    rows = fact_with_customer.where(F.col("customer_key").isNotNull()).withColumn(
        "age_band", age_band(age_in_years(F.col("birthdate"), _as_of(as_of)))
    )
    agg = rows.groupBy("gender", "marital_status", "age_band").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        total("sales_amount").alias("revenue"),
    )
    return agg.withColumn("avg_revenue_per_customer", ratio(F.col("revenue"), F.col("customers")))


def top_per_group(per_item: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Items ranked by ``value`` descending within ``group`` (NULL is a group),
    keeping ranks up to ``k`` with ties.

    Spark pushes the rank limit below the shuffle (a partial group limit), so
    a large group sends only its top rows per map task.
    """
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(value))
    return per_item.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_customers_by_country(fact_with_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers of each country, ties included."""
    per_customer = (
        fact_with_customer.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "customer_number", "country")
        .agg(total("sales_amount").alias("revenue"), F.count_distinct("order_number").alias("orders"))
    )
    return top_per_group(per_customer, "country", "revenue", k).select(
        "country", F.col("rank").cast("int").alias("rank"), "customer_key", "customer_number", "revenue", "orders"
    )


def top_products_by_category(fact_with_product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each category, ties included."""
    per_product = (
        fact_with_product.where(F.col("product_key").isNotNull())
        .groupBy("product_key", "product_number", "product_name", "category")
        .agg(total("quantity").alias("units"), total("sales_amount").alias("revenue"))
    )
    return top_per_group(per_product, "category", "revenue", k).select(
        "category", F.col("rank").cast("int").alias("rank"), "product_key", "product_number", "product_name",
        "units", "revenue",
    )


def category_share_by_year(fact_with_category: DataFrame) -> DataFrame:
    """Each category's revenue and share of its order year's revenue."""
    per = (
        fact_with_category.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("year"), "category")
        .agg(total("sales_amount").alias("revenue"))
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.select("year", "category", "revenue", ratio(F.col("revenue"), year_total).alias("share"))


def _buyers(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def rfm_segments(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buying customer.

    A score is 1 + floor(5 * L / N), L counting customers with a strictly
    worse value. L comes from the number of customers with each value, summed up
    in parallel, not from one window over all customers.
    """
    per = _buyers(fact).groupBy("customer_key").agg(
        F.datediff(_as_of(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        total("sales_amount").alias("monetary"),
    )
    per = Scratch(fact.sparkSession).store(per)
    n = per.count()
    # Worse recency is larger.
    scored = rows_below(per, "recency_days", "_r", ascending=False)
    scored = rows_below(rows_below(scored, "frequency", "_f"), "monetary", "_m")

    def score(below: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / F.lit(max(n, 1)))).cast("int")

    return scored.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    ).withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                 F.col("m_score").cast("string")))


def _customer_months(fact: DataFrame, *aggs: Column) -> DataFrame:
    """One row per (customer, order month) with the customer's first month.

    The window runs over customer-month rows, at most one per month per
    customer, so a very active customer stays small.
    """
    grouped = _buyers(fact).groupBy("customer_key", month_of("order_date").alias("month"))
    cm = grouped.agg(*aggs) if aggs else grouped.agg(F.count(F.lit(1)).alias("_lines"))
    return cm.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_key")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort still ordering k months later."""
    cm = _customer_months(fact)
    sizes = cm.where(F.col("month") == F.col("first_month")).groupBy(
        F.col("first_month").alias("cohort")
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = cm.groupBy(
        F.col("first_month").alias("cohort"),
        F.months_between("month", "first_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active",
        ratio(F.col("active"), F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning(fact: DataFrame) -> DataFrame:
    """Per month, buying customers and revenue split into first-time and
    returning customers."""
    cm = _customer_months(fact, F.sum("sales_amount").alias("_revenue"))
    is_new = F.col("month") == F.col("first_month")
    return cm.groupBy("month").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("_revenue"))).cast("bigint").alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("_revenue"))).cast("bigint").alias("returning_revenue"),
    )


def order_gaps(fact: DataFrame) -> DataFrame:
    """Per repeat customer: distinct order days and the median, mean and
    largest gap in days between successive ones."""
    days = _buyers(fact).select("customer_key", "order_date").distinct()
    gaps = days.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    )
    return gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.percentile(F.col("gap"), F.lit(0.5)).cast("double").alias("median_gap_days"),
        F.avg("gap").cast("double").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    ).where(F.col("order_days") >= 2)


def churned_customers(
    fact_with_customer: DataFrame, as_of: dt.date | None = None, inactive_days: int = 180
) -> DataFrame:
    """Customers whose last order lies more than ``inactive_days`` before ``as_of``."""
    per = _buyers(fact_with_customer).groupBy("customer_key", "customer_number").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("lifetime_orders"),
        total("sales_amount").alias("lifetime_revenue"),
    )
    inactive = F.datediff(_as_of(as_of), F.col("last_order_date")).cast("int")
    return per.select(
        "customer_key", "customer_number", "last_order_date", inactive.alias("days_inactive"),
        "lifetime_orders", "lifetime_revenue",
    ).where(F.col("days_inactive") > inactive_days)


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order: first dates, lines, distinct products, units,
    revenue and distinct customers."""
    return fact.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.min("shipping_date").alias("ship_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
        sum0("quantity").alias("units"),
        sum0("sales_amount").alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
    )


def order_size_distribution(orders: DataFrame) -> DataFrame:
    """Histogram of orders by total units, with revenue and share of orders."""
    # One row per order size: a small single-partition window.
    n_orders = F.sum("orders").over(Window.partitionBy())
    return orders.groupBy("units").agg(
        F.count(F.lit(1)).alias("orders"), total("revenue").alias("revenue")
    ).withColumn("share", ratio(F.col("orders"), n_orders))


def weekday_pattern(fact: DataFrame) -> DataFrame:
    """Orders, units, revenue and average revenue per order day, by ISO
    weekday (1 = Monday)."""
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday")).agg(
        F.count_distinct("order_number").alias("orders"),
        total("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
        F.count_distinct("order_date").alias("_days"),
    ).select("weekday", "orders", "units", "revenue", ratio(F.col("revenue"), F.col("_days")).alias("avg_daily_revenue"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per month with dated facts."""
    return _monthly(fact.where(F.col("order_date").isNotNull()), total("sales_amount").alias("revenue"))


def ytd_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the year-to-date total and the previous year's
    year-to-date total at the same month."""
    # Each month counts in its own year and, for comparison, in the next one, so
    # the sales are added up once for both totals.
    monthly = monthly_revenue(fact).withColumn("_years_later", F.explode(F.array(F.lit(0), F.lit(1))))
    year_to_date = (
        Window.partitionBy(F.year("month") + F.col("_years_later"))
        .orderBy(F.month("month"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def to_date(years_later: int) -> Column:
        counted = F.when(F.col("_years_later") == years_later, F.col("revenue"))
        return F.sum(counted).over(year_to_date).cast("bigint")

    both = monthly.withColumns({"ytd_revenue": to_date(0), "prior_ytd_revenue": to_date(1)})
    return both.where(F.col("_years_later") == 0).drop("_years_later")


def revenue_moving_average(fact: DataFrame) -> DataFrame:
    """Revenue for every calendar month from the first to the last dated
    month (0 without sales) with the trailing three-month average."""
    monthly = monthly_revenue(fact)
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(monthly, "month", "left").select(
        "month", F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue")
    )
    # One row per calendar month: a small single-partition window.
    w = Window.orderBy("month").rowsBetween(-2, 0)
    return filled.withColumn("avg_3m", F.avg("revenue").over(w).cast("double"))


def product_monthly_price(fact: DataFrame) -> DataFrame:
    """Per product and month: units, revenue, effective unit price, distinct
    list prices and the price change from the product's previous month sold."""
    per = fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "product_key", month_of("order_date").alias("month")
    ).agg(
        total("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
        F.count_distinct("price").alias("list_prices"),
    ).withColumn("avg_price", ratio(F.col("revenue"), F.col("units")))
    prev = F.lag("avg_price").over(Window.partitionBy("product_key").orderBy("month"))
    return per.select(
        "product_key", "month", "units", "revenue", "avg_price", "list_prices",
        (ratio(F.col("avg_price"), prev) - F.lit(1.0)).alias("price_change"),
    )


def abc_classes(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Classify products A, B or C by cumulative share of total revenue.

    Products are ordered by revenue descending then key; the cumulative
    share before a product decides: below 0.8 is A, below 0.95 B, else C;
    products without positive revenue are C.
    """
    per = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("_rev")
    )
    products = dim_products.select("product_key").join(per, "product_key", "left").select(
        "product_key", F.coalesce(F.col("_rev"), F.lit(0)).cast("bigint").alias("revenue")
    )
    products = Scratch(fact.sparkSession).store(products)
    grand_total = products.agg(F.sum("revenue")).scalar()
    ordered = ordered_prefix(
        products, [("revenue", False), ("product_key", True)], row_number="rank",
        running_sums={"_cum": "revenue"},
    )
    cum_share = ratio(F.col("_cum"), grand_total)
    before = ratio(F.col("_cum") - F.col("revenue"), grand_total)
    cls = (
        F.when(F.col("revenue") <= 0, "C").when(before < 0.8, "A").when(before < 0.95, "B").otherwise("C")
    )
    return ordered.select("product_key", "revenue", "rank", cum_share.alias("cum_share"), cls.alias("class"))


def revenue_yoy_by_category(fact_with_category: DataFrame) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and growth."""
    per = (
        fact_with_category.where(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").cast("int").alias("year"))
        .agg(total("sales_amount").alias("revenue"))
    )
    year_before = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    prior = F.sum("revenue").over(year_before).cast("bigint")
    return per.withColumn("prior_revenue", prior).select(
        "category", "year", "revenue", "prior_revenue",
        (ratio(F.col("revenue"), F.col("prior_revenue")) - F.lit(1.0)).alias("growth"),
    )


def revenue_change_drivers(fact_with_category: DataFrame) -> DataFrame:
    """What drove each category's revenue change from the year before.

    Products sold in both years explain it by their total units (volume), their
    revenue per unit (price) and the shares of dear and cheap ones (mix). All
    other products are the range effect. The four add up to the change.
    """
    sold = (
        fact_with_category.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("category", "product_key", F.year("order_date").alias("year"))
        .agg(sum0("quantity").alias("q"), sum0("sales_amount").alias("r"))
    )
    # Each year's sums count for that year, and as the past of the next one.
    none = F.lit(0).cast("bigint")
    q, r = F.col("q"), F.col("r")
    as_now = F.struct(F.col("year"), q.alias("q"), r.alias("r"), none.alias("q0"), none.alias("r0"), F.lit(True).alias("now"))
    as_past = F.struct((F.col("year") + 1).alias("year"), none.alias("q"), none.alias("r"), q.alias("q0"), r.alias("r0"), F.lit(False).alias("now"))
    pairs = (
        sold.select("category", "product_key", F.inline(F.array(as_now, as_past)))
        .groupBy("category", "product_key", "year")
        .agg(*(F.sum(c).alias(c) for c in ("q", "r", "q0", "r0")), F.max("now").alias("now"), F.min("now").alias("only_now"))
    )
    stays = (F.col("q") > 0) & (F.col("q0") > 0)
    price = F.col("r") - F.when(stays, F.col("q").cast("double") * F.col("r0") / F.col("q0"))
    sums = (
        pairs.groupBy("category", "year")
        .agg(
            total("r").alias("revenue"), total("r0").alias("prior_revenue"),
            *(F.sum(F.when(stays, F.col(c))).alias(f"s_{c}") for c in ("q", "r", "q0", "r0")),
            F.sum(price).alias("price"),
            F.coalesce(F.sum(F.when(~stays, F.col("r") - F.col("r0"))), F.lit(0)).cast("bigint").alias("range_effect"),
            F.max("now").alias("_now"), F.min("only_now").alias("_only_now"),
        )
        .where(F.col("_now") & ~F.col("_only_now"))
    )
    volume = (F.col("s_q") - F.col("s_q0")) * F.col("s_r0").cast("double") / F.col("s_q0")
    mix = F.col("s_r") - F.col("s_r0") - volume - F.col("price")
    effects = {"volume_effect": volume, "price_effect": F.col("price"), "mix_effect": mix}
    return sums.select(
        "category", "year", "revenue", "prior_revenue",
        *(F.coalesce(F.round(effect, 2), F.lit(0.0)).alias(name) for name, effect in effects.items()),
        "range_effect",
    )


def inactive_products(
    fact: DataFrame, dim_products: DataFrame, as_of: dt.date | None = None, window_days: int = 365
) -> DataFrame:
    """Current products with no dated sale in ``[as_of - window_days, as_of]``."""
    as_of_col = _as_of(as_of)
    in_window = (F.col("order_date") >= F.date_sub(as_of_col, window_days)) & (F.col("order_date") <= as_of_col)
    per = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.max("order_date").alias("last_sale_date"),
        F.sum("sales_amount").alias("_rev"),
        F.count(F.when(in_window, 1)).alias("_recent"),
    )
    rows = dim_products.select("product_key", "product_number", "category").join(per, "product_key", "left")
    return rows.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "product_key", "product_number", "category", "last_sale_date",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("bigint").alias("lifetime_revenue"),
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month of silver lines: lead time from order to shipment,
    shipments before the order, late shipments and missing due dates."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    lead = F.datediff(s, o)
    return (
        sales.where(o.isNotNull())
        .groupBy(month_of("sls_order_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(s).alias("dated_lines"),
            F.avg(lead).cast("double").alias("avg_ship_days"),
            F.max(lead).cast("int").alias("max_ship_days"),
            F.count(F.when(s < o, 1)).alias("shipped_before_order"),
            F.count(F.when(s.isNotNull() & d.isNotNull() & (s > d), 1)).alias("late_lines"),
            F.count(F.when(d.isNull(), 1)).alias("missing_due"),
        )
    )


def revenue_restatement(raw_sales: DataFrame) -> DataFrame:
    """How each order month's revenue becomes known as late lines land.

    ``raw_sales`` includes ``landed_at``. ``lag`` counts calendar months (UTC) from
    the order month to the month of landing, 0 for earlier landings. Repeated lines
    count each time; lines without an order date count nowhere.
    """
    lines = raw_sales.select(*silver_sales_columns(), "landed_at").where(F.col("sls_order_dt").isNotNull())
    months = lambda c: F.year(c) * 12 + F.month(c)
    lag = F.greatest(months("landed_at") - months("sls_order_dt"), F.lit(0))
    per = lines.groupBy(month_of("sls_order_dt").alias("month"), lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("lines"), sum0("sls_sales").alias("revenue")
    )
    month = Window.partitionBy("month")
    known = F.sum("revenue").over(month.orderBy("lag")).cast("bigint")
    return per.select(
        "month", "lag", "lines", "revenue", known.alias("known_revenue"),
        ratio(known, F.sum("revenue").over(month)).alias("known_share"),
    )
