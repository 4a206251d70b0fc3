-- How many rows refer to each key of the five lookups.
SELECT *, count(*) AS referring_rows
FROM (
    SELECT unnest(['demographics', 'location']) AS lookup_name, cst_key AS key_value FROM $silver_customers
    UNION ALL SELECT 'category', cat_id FROM $current_rows
    UNION ALL SELECT 'product', sls_prd_key FROM crm_prd_sales_details
    UNION ALL SELECT 'customer', sls_cust_id::TEXT FROM crm_prd_sales_details
)
GROUP BY ALL
