-- Recency, frequency and monetary scores 1-5 per buying customer at 2026-01-01.
WITH per AS (
    SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT order_number) AS frequency, CAST(sum(sales_amount) AS BIGINT) AS monetary
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
),
scored AS (
    SELECT *,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT count(*) FROM per)) AS INTEGER) AS r_score,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT count(*) FROM per)) AS INTEGER) AS f_score,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1) / (SELECT count(*) FROM per)) AS INTEGER) AS m_score
    FROM per
)
SELECT customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored
