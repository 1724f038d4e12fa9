-- Current products with no dated sale in the 365 days up to 2026-01-01.
WITH per AS (
    SELECT product_key, max(order_date) AS last_sale_date, sum(sales_amount) AS rev,
           count(*) FILTER (WHERE order_date BETWEEN DATE '2026-01-01' - 365 AND DATE '2026-01-01') AS recent
    FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1
)
SELECT d.product_key, d.product_number, d.category, per.last_sale_date,
       CAST(coalesce(per.rev, 0) AS BIGINT) AS lifetime_revenue
FROM dim_products d LEFT JOIN per ON d.product_key = per.product_key
WHERE coalesce(per.recent, 0) = 0
