-- Cleansed sales with their customer keys.
SELECT sales.*, customer_key FROM $silver_sales AS sales LEFT JOIN $dim_customers ON customer_id = sls_cust_id
