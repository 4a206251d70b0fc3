-- One row per order.
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
    count(*) AS line_count, count(DISTINCT sls_cust_id) AS customer_count, count(DISTINCT sls_prd_key) AS product_count,
    ifnull(sum(sls_sales), 0)::BIGINT AS revenue, ifnull(sum(sls_quantity), 0)::BIGINT AS units,
    first(sls_ship_dt ORDER BY sls_ship_dt DESC NULLS FIRST) AS completed_date
FROM $silver_sales
WHERE sls_ord_num NOTNULL
GROUP BY sls_ord_num
