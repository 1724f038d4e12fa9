-- Revenue per category and order year with the previous year's revenue and growth.
WITH per AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.year, a.revenue, b.revenue AS prior_revenue,
       CAST(a.revenue AS DOUBLE) / nullif(b.revenue, 0) - 1 AS growth
FROM per a LEFT JOIN per b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
