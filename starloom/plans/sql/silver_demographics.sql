-- Cleansed ERP birth dates and genders.
SELECT
    regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate < DATE '2025-06-15', bdate, NULL) AS bdate,
    ifnull((SELECT erp_genders FROM $code_labels)[gen.trim(' ').upper()], 'n/a') AS gen
FROM erp_cust_az12
