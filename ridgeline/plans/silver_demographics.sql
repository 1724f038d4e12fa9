-- ERP demographics: NAS prefix removed in any case, future birthdates dropped, gender unified.
SELECT CASE WHEN lower(substr(cid, 1, 3)) = 'nas' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
