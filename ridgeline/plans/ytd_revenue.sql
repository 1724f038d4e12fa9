-- Monthly revenue with year-to-date and the previous year's year-to-date at the same month.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS revenue
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
),
y AS (
    SELECT month, revenue,
           CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_revenue
    FROM m
)
SELECT y.month, y.revenue, y.ytd_revenue,
       (SELECT CAST(sum(p.revenue) AS BIGINT) FROM m p
        WHERE year(p.month) = year(y.month) - 1 AND month(p.month) <= month(y.month)) AS prior_ytd_revenue
FROM y
