-- One row per delivered file: data lines, rows loaded, rows rejected, status with at most 10 rejects.
WITH lines AS (
    SELECT file_name,
           CASE regexp_extract(file_name, '^(.*)_[0-9]+\.csv$', 1)
                WHEN 'crm/cust_info' THEN 'crm_cst_info' WHEN 'crm/prd_info' THEN 'crm_prd_info'
                WHEN 'crm/sales_details' THEN 'crm_sales_details' WHEN 'erp/cust_az12' THEN 'erp_cust_az12'
                WHEN 'erp/loc_a101' THEN 'erp_loc_a101' WHEN 'erp/px_cat_g1v2' THEN 'erp_px_cat_g1v2' END AS table_name
    FROM extract_lines WHERE line_no > 1
),
per AS (
    SELECT l.file_name, l.table_name, count(*) AS data_lines,
           (SELECT count(*) FROM extract_rejects r WHERE r.file_name = l.file_name) AS rows_rejected
    FROM lines l WHERE l.table_name IS NOT NULL GROUP BY 1, 2
)
SELECT file_name, table_name, data_lines,
       CASE WHEN rows_rejected > 10 THEN 0 ELSE data_lines - rows_rejected END AS rows_loaded,
       rows_rejected, CASE WHEN rows_rejected > 10 THEN 'failed' ELSE 'loaded' END AS status
FROM per
