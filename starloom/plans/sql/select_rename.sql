-- Cleansed sales under their business names.
FROM (SELECT * EXCLUDE (sls_prd_key, sls_cust_id) FROM $silver_sales)
    AS sales (order_number, order_date, ship_date, due_date, sales_amount, quantity, price)
