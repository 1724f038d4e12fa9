-- Orders, buying customers, units, revenue and revenue share per customer country.
SELECT c.country, count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
       CAST(sum(f.sales_amount) AS DOUBLE) / nullif((SELECT sum(sales_amount) FROM fact_sales), 0) AS revenue_share
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country
