-- Cleansed sales lines.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_day AS sls_order_dt, ship_day AS sls_ship_dt, due_day AS sls_due_dt,
    repaired_amount::INT AS sls_sales, sls_quantity, repaired_price::INT AS sls_price
FROM $repaired_sales
