-- The sales lines after the next extract.
WITH added AS (WITH crm_prd_sales_details AS (FROM crm_sales_delta) FROM $accepted_sales)
FROM $silver_sales ANTI JOIN added USING (sls_ord_num) UNION ALL FROM added
