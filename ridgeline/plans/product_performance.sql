-- Per product: orders, units, revenue, share of all fact revenue and rank by revenue within its category.
WITH per AS (
    SELECT product_key, count(DISTINCT order_number) AS orders,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
    FROM fact_sales GROUP BY product_key
),
prows AS (
    SELECT coalesce(d.product_key, per.product_key) AS product_key, d.product_number, d.category,
           coalesce(per.orders, 0) AS orders, coalesce(per.units, 0) AS units, coalesce(per.revenue, 0) AS revenue
    FROM (SELECT product_key, product_number, category FROM dim_products) d
    FULL OUTER JOIN per ON d.product_key = per.product_key
),
tot AS (SELECT sum(sales_amount) AS t FROM fact_sales)
SELECT product_key, product_number, category, orders, units, revenue,
       CAST(revenue AS DOUBLE) / nullif((SELECT t FROM tot), 0) AS revenue_share,
       CASE WHEN product_key IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY category, product_key IS NULL ORDER BY revenue DESC) AS INTEGER) END AS category_rank
FROM prows
