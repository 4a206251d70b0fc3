-- The latest record of each customer, cleansed.
WITH winners AS $latest_per_key
FROM (WITH crm_cust_info AS (FROM winners) FROM $tidy_customers)
