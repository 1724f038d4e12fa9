-- Per repeat customer: distinct order days and median, mean and largest gap between successive ones.
WITH d AS (
    SELECT DISTINCT customer_key, order_date FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
g AS (SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
       CAST(avg(gap) AS DOUBLE) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
