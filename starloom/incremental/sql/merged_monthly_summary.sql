-- Sales per month and product after the next extract.
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key AS product_number, count(*) AS line_count,
    ifnull(sum(sls_sales), 0)::BIGINT AS revenue, ifnull(sum(sls_quantity), 0)::BIGINT AS units
FROM $merged_sales
GROUP BY ALL
