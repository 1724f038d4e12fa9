-- Per month: first-time and returning buying customers and their revenue.
WITH cm AS (
    SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_key) AS first_month FROM cm)
SELECT month,
       count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month <> first_month) AS returning_customers,
       CAST(sum(revenue) FILTER (WHERE month = first_month) AS BIGINT) AS new_revenue,
       CAST(sum(revenue) FILTER (WHERE month <> first_month) AS BIGINT) AS returning_revenue
FROM f GROUP BY month
