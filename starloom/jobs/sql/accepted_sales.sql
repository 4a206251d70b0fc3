-- The sales lines that a forgiving load keeps, cleansed.
WITH sound AS (SELECT * EXCLUDE (reason) FROM $screened_sales WHERE reason ISNULL)
FROM (WITH crm_prd_sales_details AS (FROM sound) FROM $silver_sales)
