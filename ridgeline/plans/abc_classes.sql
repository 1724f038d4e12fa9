-- Products classed A/B/C by the cumulative revenue share before them, in revenue order.
WITH per AS (
    SELECT d.product_key, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
    FROM dim_products d LEFT JOIN fact_sales f ON f.product_key = d.product_key GROUP BY 1
),
o AS (
    SELECT product_key, revenue,
           row_number() OVER (ORDER BY revenue DESC, product_key) AS rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           (SELECT sum(revenue) FROM per) AS tot
    FROM per
)
SELECT product_key, revenue, rank, CAST(cum AS DOUBLE) / nullif(tot, 0) AS cum_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN CAST(cum - revenue AS DOUBLE) / nullif(tot, 0) < 0.8 THEN 'A'
            WHEN CAST(cum - revenue AS DOUBLE) / nullif(tot, 0) < 0.95 THEN 'B'
            ELSE 'C' END AS class
FROM o
