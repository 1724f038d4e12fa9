-- Buyers, orders and revenue by gender, marital status and age band at 2026-01-01.
WITH r AS (
    SELECT f.customer_key, f.order_number, f.sales_amount, c.gender, c.marital_status,
           year(DATE '2026-01-01') - year(c.birthdate)
             - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END AS age
    FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
)
SELECT gender, marital_status,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders,
       CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT customer_key) AS avg_revenue_per_customer
FROM r GROUP BY 1, 2, 3
