-- Histogram of orders by total units, with their revenue and share of all orders.
SELECT units, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue,
       count(*) / (SELECT count(*) FROM order_summary) AS share
FROM order_summary GROUP BY units
