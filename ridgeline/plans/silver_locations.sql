-- ERP locations: dashes removed from the key, country names standardised.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
