-- Lines and revenue per order month and lag of landing, with the revenue known by then and its share.
WITH s AS (
    SELECT CAST(date_trunc('month', try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS DATE) AS month, landed_at,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS amount
    FROM crm_sales_details WHERE length(CAST(sls_order_dt AS VARCHAR)) = 8
), m AS (
    SELECT month, CAST(greatest(datediff('month', month, landed_at), 0) AS INTEGER) AS lag,
           count(*) AS lines, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
    FROM s WHERE month IS NOT NULL GROUP BY 1, 2
), k AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY month ORDER BY lag) AS BIGINT) AS known_revenue,
           sum(revenue) OVER (PARTITION BY month) AS month_revenue
    FROM m
)
SELECT month, lag, lines, revenue, known_revenue, CAST(known_revenue AS DOUBLE) / nullif(month_revenue, 0) AS known_share FROM k
