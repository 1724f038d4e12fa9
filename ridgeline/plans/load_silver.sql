-- One report row per silver table load, with the rows each cleaning job writes.
SELECT 'crm_customer' AS table_name, 1 AS step, 'loaded' AS status, (SELECT count(*) FROM silver_customers) AS row_count
UNION ALL SELECT 'crm_product', 2, 'loaded', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales', 3, 'loaded', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_demographic', 4, 'loaded', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'erp_location', 5, 'loaded', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_category', 6, 'loaded', (SELECT count(*) FROM silver_categories)
