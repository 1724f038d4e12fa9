-- Malformed data lines of the delivered extracts with the reason and first bad column.
WITH l AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line,
           CASE regexp_extract(file_name, '^(.*)_[0-9]+\.csv$', 1)
                WHEN 'crm/cust_info' THEN 'crm_cst_info' WHEN 'crm/prd_info' THEN 'crm_prd_info'
                WHEN 'crm/sales_details' THEN 'crm_sales_details' WHEN 'erp/cust_az12' THEN 'erp_cust_az12'
                WHEN 'erp/loc_a101' THEN 'erp_loc_a101' WHEN 'erp/px_cat_g1v2' THEN 'erp_px_cat_g1v2' END AS table_name
    FROM extract_lines WHERE line_no > 1
),
s AS (SELECT *, string_split(line, ',') AS f FROM l WHERE table_name IS NOT NULL),
c AS (
    SELECT *,
           CASE table_name WHEN 'crm_cst_info' THEN 7 WHEN 'crm_prd_info' THEN 7 WHEN 'crm_sales_details' THEN 9
                WHEN 'erp_cust_az12' THEN 3 WHEN 'erp_loc_a101' THEN 2 WHEN 'erp_px_cat_g1v2' THEN 4 END = len(f) AS count_ok
    FROM s
),
b AS (
    SELECT *,
           CASE WHEN count_ok THEN CASE table_name
               WHEN 'crm_cst_info' THEN coalesce(
                   CASE WHEN f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL) THEN 'cst_id' END,
                   CASE WHEN f[7] <> '' AND NOT (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL) THEN 'cst_create_date' END)
               WHEN 'crm_prd_info' THEN coalesce(
                   CASE WHEN f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL) THEN 'prd_id' END,
                   CASE WHEN f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL) THEN 'prd_cost' END,
                   CASE WHEN f[6] <> '' AND NOT (regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[6], '%Y-%m-%d') IS NOT NULL) THEN 'prd_start_dt' END,
                   CASE WHEN f[7] <> '' AND NOT (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL) THEN 'prd_end_dt' END)
               WHEN 'crm_sales_details' THEN coalesce(
                   CASE WHEN f[3] <> '' AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL) THEN 'sls_cust_id' END,
                   CASE WHEN f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL) THEN 'sls_order_dt' END,
                   CASE WHEN f[5] <> '' AND NOT (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL) THEN 'sls_ship_dt' END,
                   CASE WHEN f[6] <> '' AND NOT (regexp_full_match(f[6], '-?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL) THEN 'sls_due_dt' END,
                   CASE WHEN f[7] <> '' AND NOT (regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS INTEGER) IS NOT NULL) THEN 'sls_sales' END,
                   CASE WHEN f[8] <> '' AND NOT (regexp_full_match(f[8], '-?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL) THEN 'sls_quantity' END,
                   CASE WHEN f[9] <> '' AND NOT (regexp_full_match(f[9], '-?[0-9]+') AND try_cast(f[9] AS INTEGER) IS NOT NULL) THEN 'sls_price' END)
               WHEN 'erp_cust_az12' THEN
                   CASE WHEN f[2] <> '' AND NOT (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL) THEN 'bdate' END
               END END AS bad_column
    FROM c
)
SELECT file_name, line_no, line, CASE WHEN NOT count_ok THEN 'field_count' ELSE 'bad_value' END AS reason, bad_column AS column
FROM b WHERE NOT count_ok OR bad_column IS NOT NULL
