-- How many silver customers find ERP demographic and location rows.
WITH d AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_demographics GROUP BY 1),
l AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_locations GROUP BY 1),
per AS (
    SELECT coalesce(d.n, 0) AS dn, coalesce(l.n, 0) AS ln
    FROM silver_customers c
    LEFT JOIN d ON upper(rtrim(c.cst_key, ' ')) = d.k
    LEFT JOIN l ON upper(rtrim(c.cst_key, ' ')) = l.k
)
SELECT count(*) AS customers, count(*) FILTER (WHERE dn > 0) AS with_demographics,
       count(*) FILTER (WHERE ln > 0) AS with_location, count(*) FILTER (WHERE dn > 0 AND ln > 0) AS with_both,
       count(*) FILTER (WHERE dn = 0 AND ln = 0) AS with_neither, count(*) FILTER (WHERE dn > 1 OR ln > 1) AS multi_matched,
       (SELECT count(*) FROM dim_customers) AS dimension_rows
FROM per
