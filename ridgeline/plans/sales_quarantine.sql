-- Silver lines failing validation, with their reasons in rule order.
WITH pk AS (SELECT DISTINCT upper(rtrim(product_number, ' ')) AS k FROM dim_products),
ck AS (SELECT DISTINCT customer_id FROM dim_customers),
x AS (
    SELECT s.*, pk.k IS NOT NULL AS pm, ck.customer_id IS NOT NULL AS cm
    FROM silver_sales s
    LEFT JOIN pk ON upper(rtrim(s.sls_prd_key, ' ')) = pk.k
    LEFT JOIN ck ON s.sls_cust_id = ck.customer_id
),
r AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
           list_filter([
               CASE WHEN sls_order_dt IS NULL THEN 'no_order_date' END,
               CASE WHEN NOT pm THEN 'unknown_product' END,
               CASE WHEN NOT cm THEN 'unknown_customer' END,
               CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN 'no_amount' END,
               CASE WHEN sls_quantity IS NULL OR sls_quantity <= 0 THEN 'no_quantity' END,
               CASE WHEN sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL AND sls_ship_dt < sls_order_dt THEN 'ship_before_order' END
           ], lambda v: v IS NOT NULL) AS reasons
    FROM x
)
SELECT * FROM r WHERE len(reasons) > 0
