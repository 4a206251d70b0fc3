-- Every key on the looked-up side of the five lookups.
SELECT 'demographics' AS lookup_name, cid AS key_value FROM $silver_demographics
UNION ALL SELECT 'location', cid FROM $silver_locations
UNION ALL SELECT 'category', id FROM $silver_categories
UNION ALL SELECT 'product', product_number FROM $dim_products
UNION ALL SELECT 'customer', customer_id::TEXT FROM $dim_customers
