-- Revenue for every calendar month between the first and last dated month, with a trailing 3-month mean.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS revenue
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
),
cal AS (
    SELECT CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
),
filled AS (SELECT cal.month, CAST(coalesce(m.revenue, 0) AS BIGINT) AS revenue FROM cal LEFT JOIN m ON cal.month = m.month)
SELECT month, revenue, avg(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM filled
