-- Per customer: orders, products, units, revenue, average order value, first/last order, recency at 2026-01-01.
WITH per AS (
    SELECT customer_key, count(DISTINCT order_number) AS orders, count(DISTINCT product_key) AS products,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fact_sales GROUP BY customer_key
)
SELECT coalesce(d.customer_key, per.customer_key) AS customer_key, d.customer_number, d.country,
       coalesce(per.orders, 0) AS orders, coalesce(per.products, 0) AS products,
       coalesce(per.units, 0) AS units, coalesce(per.revenue, 0) AS revenue,
       CASE WHEN coalesce(per.orders, 0) > 0 THEN CAST(per.revenue AS DOUBLE) / per.orders END AS avg_order_value,
       per.first_order_date, per.last_order_date,
       CAST(DATE '2026-01-01' - per.last_order_date AS INTEGER) AS days_since_last_order
FROM (SELECT customer_key, customer_number, country FROM dim_customers) d
FULL OUTER JOIN per ON d.customer_key = per.customer_key
