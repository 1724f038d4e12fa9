-- One row per order: first dates, lines, distinct products, units, revenue, distinct customers.
SELECT order_number, min(order_date) AS order_date, min(shipping_date) AS ship_date, count(*) AS lines,
       count(DISTINCT product_key) AS products, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(DISTINCT customer_key) AS customers
FROM fact_sales GROUP BY order_number
