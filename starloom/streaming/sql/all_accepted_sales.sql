-- The sound lines of both sales extracts, cleansed.
WITH both_extracts AS (FROM crm_prd_sales_details UNION ALL FROM crm_sales_delta)
FROM (WITH crm_prd_sales_details AS (FROM both_extracts) FROM $accepted_sales)
