-- Raw order lines hit by each sales data-quality rule.
WITH pk AS (SELECT DISTINCT upper(rtrim(product_number, ' ')) AS k FROM dim_products),
ck AS (SELECT DISTINCT customer_id FROM dim_customers),
x AS (
    SELECT r.sls_sales AS raw_sales, r.sls_price AS raw_price, r.sls_quantity AS raw_qty, r.landed_at,
           pk.k IS NOT NULL AS pm, ck.customer_id IS NOT NULL AS cm,
           CASE WHEN r.sls_order_dt IS NULL OR r.sls_order_dt = 0 OR length(CAST(r.sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(r.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS o,
           CASE WHEN r.sls_ship_dt IS NULL OR r.sls_ship_dt = 0 OR length(CAST(r.sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(r.sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS s,
           CASE WHEN r.sls_due_dt IS NULL OR r.sls_due_dt = 0 OR length(CAST(r.sls_due_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(r.sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS d,
           CASE WHEN r.sls_sales IS NULL OR r.sls_sales <= 0 OR r.sls_sales <> r.sls_quantity * abs(r.sls_price)
                THEN r.sls_quantity * abs(r.sls_price) ELSE r.sls_sales END AS amount,
           CASE WHEN r.sls_price IS NULL OR r.sls_price <= 0
                THEN CAST(trunc(CAST(r.sls_sales AS DOUBLE) / nullif(r.sls_quantity, 0)) AS INTEGER)
                ELSE r.sls_price END AS price
    FROM crm_sales_details r
    LEFT JOIN pk ON upper(rtrim(r.sls_prd_key, ' ')) = pk.k
    LEFT JOIN ck ON r.sls_cust_id = ck.customer_id
)
SELECT 'order_date_unusable' AS rule, count(*) FILTER (WHERE o IS NULL) AS rows FROM x
UNION ALL SELECT 'ship_date_unusable', count(*) FILTER (WHERE s IS NULL) FROM x
UNION ALL SELECT 'due_date_unusable', count(*) FILTER (WHERE d IS NULL) FROM x
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE o IS NOT NULL AND s IS NOT NULL AND s < o) FROM x
UNION ALL SELECT 'amount_repaired', count(*) FILTER (WHERE amount IS DISTINCT FROM raw_sales) FROM x
UNION ALL SELECT 'price_repaired', count(*) FILTER (WHERE price IS DISTINCT FROM raw_price) FROM x
UNION ALL SELECT 'quantity_not_positive', count(*) FILTER (WHERE raw_qty IS NULL OR raw_qty <= 0) FROM x
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE NOT pm) FROM x
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE NOT cm) FROM x
UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM crm_sales_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details))
UNION ALL SELECT 'late_landing', count(*) FILTER (WHERE o IS NOT NULL AND epoch(landed_at) > epoch(CAST(o + 1 AS TIMESTAMP)) + 72 * 3600) FROM x
