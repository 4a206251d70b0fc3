-- The integer dates of each sales line and the days that they name.
SELECT sls_ord_num, COLUMNS('_dt'),
    try_strptime(if(COLUMNS('_dt') >= 10000000, COLUMNS('_dt'), NULL)::TEXT, '%Y%m%d')::DATE AS "cleansed_\0"
FROM crm_prd_sales_details
