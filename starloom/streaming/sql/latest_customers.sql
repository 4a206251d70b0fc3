-- The latest record of each customer across both extracts, cleansed.
WITH both_extracts AS (FROM crm_cust_info UNION ALL FROM crm_cust_delta)
FROM (WITH crm_cust_info AS (FROM both_extracts) FROM $silver_customers)
