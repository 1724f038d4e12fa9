-- Per product and month: units, revenue, effective price, distinct prices and change from the previous month sold.
WITH per AS (
    SELECT product_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue,
           count(DISTINCT price) AS list_prices
    FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
p AS (SELECT *, CAST(revenue AS DOUBLE) / nullif(units, 0) AS avg_price FROM per)
SELECT product_key, month, units, revenue, avg_price, list_prices,
       avg_price / nullif(lag(avg_price) OVER (PARTITION BY product_key ORDER BY month), 0) - 1 AS price_change
FROM p
