-- Orders, units, revenue and revenue per order day by ISO weekday.
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, count(DISTINCT order_number) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_date) AS avg_daily_revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
