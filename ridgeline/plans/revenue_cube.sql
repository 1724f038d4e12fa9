-- Lines, units and revenue for every subset of order year, customer country and product category.
SELECT CAST(grouping(year, country, category) AS INTEGER) AS grouping, year, country, category,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM (
    SELECT CAST(year(f.order_date) AS INTEGER) AS year, c.country, p.category, f.quantity, f.sales_amount
    FROM fact_sales f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    LEFT JOIN dim_products p ON f.product_key = p.product_key
)
GROUP BY CUBE (year, country, category)
