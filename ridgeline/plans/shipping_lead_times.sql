-- Per order month of silver lines: ship lead times, shipments before order, late lines, missing due dates.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines, count(sls_ship_dt) AS dated_lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order,
       count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_due_dt IS NULL) AS missing_due
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY 1
