-- Per product number: versions, category ids, start range, tied starts, first/last cost, current rows.
WITH v AS (
    SELECT substr(prd_key, 7) AS product_number, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
           prd_id, prd_start_dt, coalesce(prd_cost, 0) AS cost, prd_end_dt < prd_start_dt AS ebs,
           lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) IS NULL AS is_current,
           count(*) OVER (PARTITION BY prd_key, prd_start_dt) AS same_start
    FROM crm_prd_info
)
SELECT product_number, count(*) AS versions, count(DISTINCT cat_id) AS category_ids,
       min(prd_start_dt) AS first_start, max(prd_start_dt) AS last_start,
       count(*) FILTER (WHERE same_start > 1) AS tied_starts,
       first(cost ORDER BY prd_start_dt ASC, prd_id ASC) AS first_cost,
       first(cost ORDER BY prd_start_dt DESC, prd_id DESC) AS last_cost,
       count(*) FILTER (WHERE is_current) AS current_rows,
       count(*) FILTER (WHERE ebs) AS source_end_before_start
FROM v GROUP BY product_number
