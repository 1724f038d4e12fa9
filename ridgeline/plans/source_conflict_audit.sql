-- Distinct combinations of CRM gender, ERP gender and the resolved gender.
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS resolved_gender
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
