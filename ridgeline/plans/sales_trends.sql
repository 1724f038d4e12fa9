-- Monthly orders, customers, units, revenue, running revenue and change from the previous month with sales.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_number) AS orders,
           count(DISTINCT customer_key) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(sales_amount) AS BIGINT) AS revenue
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, orders, customers, units, revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue,
       revenue - lag(revenue) OVER (ORDER BY month) AS revenue_change
FROM m
