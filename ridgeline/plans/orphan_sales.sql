-- Raw product and customer keys of silver lines matching no dimension row, with lines and revenue.
WITH pk AS (SELECT DISTINCT upper(rtrim(product_number, ' ')) AS k FROM dim_products),
ck AS (SELECT DISTINCT customer_id FROM dim_customers),
x AS (
    SELECT s.sls_prd_key, s.sls_cust_id, s.sls_sales, pk.k IS NOT NULL AS pm, ck.customer_id IS NOT NULL AS cm
    FROM silver_sales s
    LEFT JOIN pk ON upper(rtrim(s.sls_prd_key, ' ')) = pk.k
    LEFT JOIN ck ON s.sls_cust_id = ck.customer_id
)
SELECT 'product' AS kind, sls_prd_key AS raw_key, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM x WHERE NOT pm GROUP BY sls_prd_key
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*), CAST(coalesce(sum(sls_sales), 0) AS BIGINT)
FROM x WHERE NOT cm GROUP BY sls_cust_id
