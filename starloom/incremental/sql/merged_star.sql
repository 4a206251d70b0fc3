-- Each sale after the next extract, with its lasting keys and what they lead to.
WITH customers AS (SELECT * EXCLUDE (merge_action) FROM $merged_customers),
customer_ids (customer_id, late) AS (
    SELECT cst_id, false FROM crm_cust_info UNION SELECT sls_cust_id, false FROM crm_prd_sales_details
    UNION SELECT cst_id, true FROM crm_cust_delta UNION SELECT sls_cust_id, true FROM crm_sales_delta
), product_numbers (product_number, late) AS (
    SELECT prd_key[7:], false FROM crm_prd_info UNION SELECT sls_prd_key, false FROM crm_prd_sales_details
    UNION SELECT prd_key[7:], true FROM crm_prd_delta UNION SELECT sls_prd_key, true FROM crm_sales_delta
), customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(late), customer_id) AS customer_key
    FROM customer_ids WHERE customer_id NOTNULL GROUP BY customer_id
), product_keys AS (
    SELECT product_number, row_number() OVER (ORDER BY min(late), product_number) AS product_key
    FROM product_numbers WHERE product_number NOTNULL GROUP BY product_number
), new_locations AS (WITH erp_loc_a101 AS (FROM erp_loc_delta) FROM $silver_locations),
locations AS (FROM $silver_locations ANTI JOIN new_locations USING (cid) UNION ALL FROM new_locations),
category_names AS (FROM erp_px_cat_g1v2 ANTI JOIN erp_px_cat_delta USING (id) UNION ALL FROM erp_px_cat_delta),
countries AS (
    SELECT cst_id, min(cntry) AS country FROM customers JOIN locations ON cid = cst_key GROUP BY ALL
), categories AS (
    SELECT DISTINCT ON (prd_key) prd_key, cat AS category
    FROM $merged_product_versions LEFT JOIN category_names ON id = cat_id
    WHERE prd_end_dt ISNULL
    ORDER BY prd_start_dt DESC NULLS FIRST, prd_id, prd_nm, cat_id, cat
)
SELECT order_number, order_date, ship_date, due_date, sales_amount, quantity, price,
    customer_key, customer_id, country, product_key, product_number, category
FROM $merged_sales AS sales (
    order_number, sold_product, buyer, order_date, ship_date, due_date, sales_amount, quantity, price
)
LEFT JOIN customer_keys ON customer_id = buyer
LEFT JOIN countries ON cst_id = buyer
LEFT JOIN product_keys ON product_number = sold_product
LEFT JOIN categories ON prd_key = sold_product
