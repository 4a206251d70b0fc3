-- Cleansed sales with their product keys.
SELECT sales.*, product_key FROM $silver_sales AS sales LEFT JOIN $dim_products ON product_number = sls_prd_key
