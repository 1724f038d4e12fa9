-- Revenue by category and subcategory with category subtotals (level 1) and a grand total (level 0).
SELECT CAST(CASE grouping(p.category, p.subcategory) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       p.category, p.subcategory, count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY ROLLUP (p.category, p.subcategory)
