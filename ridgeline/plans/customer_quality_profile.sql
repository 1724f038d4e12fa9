-- Customer-side records hit by each data-quality rule across the CRM and both ERP tables.
WITH known AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM silver_customers)
SELECT 'null_customer_id' AS rule, count(*) FILTER (WHERE cst_id IS NULL) AS rows FROM crm_cst_info
UNION ALL SELECT 'superseded_record', count(cst_id) - count(DISTINCT cst_id) FROM crm_cst_info
UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE starts_with(cst_firstname, ' ') OR ends_with(cst_firstname, ' ')
                                                 OR starts_with(cst_lastname, ' ') OR ends_with(cst_lastname, ' ')) FROM crm_cst_info
UNION ALL SELECT 'undecodable_marital', count(*) FILTER (WHERE cst_marital_status IS NULL OR upper(trim(cst_marital_status, ' ')) NOT IN ('S', 'M')) FROM crm_cst_info
UNION ALL SELECT 'undecodable_gender', count(*) FILTER (WHERE cst_gndr IS NULL OR upper(trim(cst_gndr, ' ')) NOT IN ('F', 'M')) FROM crm_cst_info
UNION ALL SELECT 'future_birthdate', count(*) FILTER (WHERE bdate > DATE '2026-01-01') FROM erp_cust_az12
UNION ALL SELECT 'unknown_gender_erp', count(*) FILTER (WHERE gen = 'n/a') FROM silver_demographics
UNION ALL SELECT 'unmatched_demographic', count(*) FILTER (WHERE known.k IS NULL)
          FROM silver_demographics d LEFT JOIN known ON upper(rtrim(d.cid, ' ')) = known.k
UNION ALL SELECT 'unmatched_location', count(*) FILTER (WHERE known.k IS NULL)
          FROM silver_locations l LEFT JOIN known ON upper(rtrim(l.cid, ' ')) = known.k
UNION ALL SELECT 'blank_country', count(*) FILTER (WHERE cntry = 'n/a') FROM silver_locations
