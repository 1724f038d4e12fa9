-- Customers whose last order is more than 180 days before 2026-01-01.
WITH per AS (
    SELECT f.customer_key, c.customer_number, max(f.order_date) AS last_order_date,
           count(DISTINCT f.order_number) AS lifetime_orders, CAST(sum(f.sales_amount) AS BIGINT) AS lifetime_revenue
    FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT customer_key, customer_number, last_order_date,
       CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_inactive, lifetime_orders, lifetime_revenue
FROM per WHERE DATE '2026-01-01' - last_order_date > 180
