-- Rows, nulls, different values and characters of each column of the six stamped silver tables.
WITH stamp AS (SELECT TIMESTAMP '2025-06-15 12:00:00' AS dwh_olusturma_tarihi),
    customers AS $silver_customers,
    products AS $silver_products,
    sales AS $silver_sales,
    demographics AS $silver_demographics,
    locations AS $silver_locations,
    categories AS $silver_categories
SELECT * REPLACE (if(column_name = 'dwh_olusturma_tarihi', 0, char_count) AS char_count)
FROM (
    WITH crm_cust_info AS (FROM customers, stamp),
        crm_prd_info AS (FROM products, stamp),
        crm_prd_sales_details AS (FROM sales, stamp),
        erp_cust_az12 AS (FROM demographics, stamp),
        erp_loc_a101 AS (FROM locations, stamp),
        erp_px_cat_g1v2 AS (FROM categories, stamp)
    FROM $bronze_column_counts
)
