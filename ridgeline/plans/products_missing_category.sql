-- Current products whose category id has no category row, with their fact line counts.
WITH ids AS (SELECT DISTINCT upper(rtrim(id, ' ')) AS k FROM silver_categories),
lines AS (SELECT product_key, count(*) AS n FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1)
SELECT d.product_key, d.product_number, d.category_id, coalesce(lines.n, 0) AS lines
FROM dim_products d LEFT JOIN lines ON d.product_key = lines.product_key
WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.k = upper(rtrim(d.category_id, ' ')))
