-- Ordered product rules over pairs in at least 10 baskets, with confidence at least 0.05.
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL),
s AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1),
p AS (
    SELECT x.product_key AS a, y.product_key AS c, count(*) AS together
    FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key <> y.product_key
    GROUP BY 1, 2 HAVING count(*) >= 10
),
t AS (SELECT count(DISTINCT order_number) AS n FROM b)
SELECT p.a AS antecedent, p.c AS consequent, p.together,
       p.together / (SELECT n FROM t) AS support,
       p.together / sa.n AS confidence,
       (p.together / sa.n) / (sc.n / (SELECT n FROM t)) AS lift
FROM p JOIN s sa ON sa.product_key = p.a JOIN s sc ON sc.product_key = p.c
WHERE p.together / sa.n >= 0.05
