-- Gross margin per product number and order year, each line costed with the version valid on its order date.
WITH l AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt, sls_sales, sls_quantity
    FROM silver_sales WHERE sls_order_dt IS NOT NULL
),
v AS (SELECT upper(rtrim(prd_key, ' ')) AS pn, prd_id, prd_start_dt, prd_end_dt, prd_cost FROM silver_products),
m AS (
    SELECT l.*, v.prd_id, v.prd_cost,
           row_number() OVER (PARTITION BY l.product_number, l.sls_order_dt, l.sls_sales, l.sls_quantity, rowid_
                              ORDER BY v.prd_start_dt DESC NULLS LAST, v.prd_id DESC NULLS LAST) AS rk
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM l) l
    LEFT JOIN v ON v.pn = l.product_number AND v.prd_start_dt <= l.sls_order_dt
               AND (v.prd_end_dt IS NULL OR l.sls_order_dt <= v.prd_end_dt)
)
SELECT product_number, CAST(year(sls_order_dt) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE prd_id IS NOT NULL AND sls_quantity IS NOT NULL) AS costed_lines,
       CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (WHERE prd_id IS NOT NULL) AS BIGINT) AS cost,
       CAST(sum(sls_sales) FILTER (WHERE prd_id IS NOT NULL AND sls_quantity IS NOT NULL) AS BIGINT)
         - CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (WHERE prd_id IS NOT NULL) AS BIGINT) AS margin
FROM m WHERE rk = 1
GROUP BY 1, 2
