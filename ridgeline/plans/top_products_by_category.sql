-- The five highest-revenue products per category, ties at the cut kept.
WITH per AS (
    SELECT f.product_key, p.product_number, p.product_name, p.category,
           CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
    FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY 1, 2, 3, 4
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rnk FROM per)
SELECT category, rnk AS rank, product_key, product_number, product_name, units, revenue FROM ranked WHERE rnk <= 5
