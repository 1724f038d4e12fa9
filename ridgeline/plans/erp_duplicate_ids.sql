-- ERP ids occurring more than once after cleaning, with row counts and distinct full rows.
SELECT 'erp_demographic' AS table_name, upper(rtrim(cid, ' ')) AS id, count(*) AS rows,
       count(DISTINCT {'a': cid, 'b': bdate, 'c': gen}) AS variants
FROM silver_demographics GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'erp_location', upper(rtrim(cid, ' ')), count(*), count(DISTINCT {'a': cid, 'b': cntry})
FROM silver_locations GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'erp_category', upper(rtrim(id, ' ')), count(*), count(DISTINCT {'a': id, 'b': cat, 'c': subcat, 'd': maintenance})
FROM silver_categories GROUP BY 2 HAVING count(*) > 1
