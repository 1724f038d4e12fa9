-- The ten highest-revenue customers per country, ties at the cut kept.
WITH per AS (
    SELECT f.customer_key, c.customer_number, c.country, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
           count(DISTINCT f.order_number) AS orders
    FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
    GROUP BY 1, 2, 3
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rnk FROM per)
SELECT country, rnk AS rank, customer_key, customer_number, revenue, orders FROM ranked WHERE rnk <= 10
