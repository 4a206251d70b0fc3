-- Sales per order day and country, each line counting once.
SELECT sls_order_dt AS order_date, country, count(*) AS line_count, ifnull(sum(sls_sales), 0)::BIGINT AS revenue,
    ifnull(sum(sls_quantity), 0)::BIGINT AS units
FROM $silver_sales
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM $dim_customers ORDER BY customer_key) ON customer_id = sls_cust_id
GROUP BY ALL
