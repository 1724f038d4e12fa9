-- Line counts and revenue of the fact against the silver lines.
WITH s AS (SELECT count(*) AS silver_lines, CAST(sum(sls_sales) AS BIGINT) AS silver_revenue FROM silver_sales),
f AS (
    SELECT count(*) AS fact_lines, CAST(sum(sales_amount) AS BIGINT) AS fact_revenue,
           count(*) FILTER (WHERE product_key IS NULL) AS null_product_key,
           count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key
    FROM fact_sales
)
SELECT s.silver_lines, s.silver_revenue, f.fact_lines, f.fact_revenue, f.null_product_key, f.null_customer_key,
       f.fact_lines - s.silver_lines AS extra_lines, f.fact_revenue - s.silver_revenue AS extra_revenue
FROM s CROSS JOIN f
