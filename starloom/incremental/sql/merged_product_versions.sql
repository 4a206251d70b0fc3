-- The product history after the next extract.
WITH corrected AS $corrected_product_versions
FROM (WITH crm_prd_info AS (FROM corrected) FROM $silver_products)
