-- The lines of both sales extracts that would abort a load.
WITH both_extracts AS (FROM crm_prd_sales_details UNION ALL FROM crm_sales_delta)
FROM (WITH crm_prd_sales_details AS (FROM both_extracts) FROM $screened_sales)
WHERE reason NOTNULL
