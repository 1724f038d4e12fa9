-- Customer dimension numbered 1..N by customer id then every other column, NULLs first.
SELECT row_number() OVER (
           ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
                    gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key,
       *
FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
)
