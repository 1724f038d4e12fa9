-- Each category's revenue and share of its order year's revenue.
WITH per AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, category, revenue, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS share
FROM per
