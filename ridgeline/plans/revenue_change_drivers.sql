-- What drove each category's revenue change from the year before: units, prices, mix and range.
WITH sold AS (
    SELECT p.category, f.product_key, CAST(year(f.order_date) AS INTEGER) AS year,
           coalesce(sum(f.quantity), 0) AS q, coalesce(sum(f.sales_amount), 0) AS r
    FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3
), years AS (
    SELECT a.category, a.year FROM (SELECT DISTINCT category, year FROM sold) a
    JOIN (SELECT DISTINCT category, year FROM sold) b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
), pairs AS (
    SELECT y.category, y.year, k.product_key, coalesce(n.q, 0) AS q, coalesce(n.r, 0) AS r, coalesce(o.q, 0) AS q0, coalesce(o.r, 0) AS r0
    FROM years y JOIN (SELECT DISTINCT category, product_key FROM sold) k ON y.category IS NOT DISTINCT FROM k.category
    LEFT JOIN sold n ON n.product_key = k.product_key AND n.year = y.year
    LEFT JOIN sold o ON o.product_key = k.product_key AND o.year = y.year - 1
), sums AS (
    SELECT category, year, sum(r) AS revenue, sum(r0) AS prior_revenue,
           sum(r - r0) FILTER (q > 0 AND q0 > 0) AS change,
           (sum(q) FILTER (q > 0 AND q0 > 0) - sum(q0) FILTER (q > 0 AND q0 > 0))
               * CAST(sum(r0) FILTER (q > 0 AND q0 > 0) AS DOUBLE) / sum(q0) FILTER (q > 0 AND q0 > 0) AS volume,
           sum(r - CAST(q AS DOUBLE) * r0 / q0) FILTER (q > 0 AND q0 > 0) AS price,
           sum(r - r0) FILTER (NOT (q > 0 AND q0 > 0)) AS range_effect
    FROM pairs GROUP BY 1, 2
)
SELECT category, year, CAST(revenue AS BIGINT) AS revenue, CAST(prior_revenue AS BIGINT) AS prior_revenue,
       coalesce(round(volume, 2), 0) AS volume_effect, coalesce(round(price, 2), 0) AS price_effect,
       coalesce(round(change - volume - price, 2), 0) AS mix_effect, CAST(coalesce(range_effect, 0) AS BIGINT) AS range_effect
FROM sums
