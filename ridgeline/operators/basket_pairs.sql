-- Unordered product pairs in at least 10 baskets (distinct products per order).
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL)
SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
GROUP BY 1, 2 HAVING count(*) >= 10
