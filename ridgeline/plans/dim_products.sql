-- Current product versions with categories, numbered 1..N by start date, number, id, category columns.
SELECT row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST) AS product_key,
       *
FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
    WHERE p.prd_end_dt IS NULL
)
