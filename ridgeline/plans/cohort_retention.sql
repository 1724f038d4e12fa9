-- Customers of each first-order-month cohort ordering again k months later.
WITH cm AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_key, min(month) AS cohort FROM cm GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, cm.month) AS INTEGER) AS month_offset, s.cohort_size,
       count(*) AS active, count(*) / s.cohort_size AS retention
FROM cm JOIN firsts c USING (customer_key) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2, 3
