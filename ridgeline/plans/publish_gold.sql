-- One report row per gold object with the rows it returns.
SELECT 'dim_customers' AS object_name, 'table' AS kind, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products', 'table', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', 'view', (SELECT count(*) FROM fact_sales)
