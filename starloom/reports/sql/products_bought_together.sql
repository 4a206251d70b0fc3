-- Pairs of products that share at least three orders.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY sls_prd_key) AS product_orders
    FROM (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_prd_sales_details)
    WHERE sls_ord_num NOTNULL AND sls_prd_key NOTNULL
)
SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS pair_orders, a.product_orders AS orders_a,
    b.product_orders AS orders_b, pair_orders / orders_a AS confidence,
    pair_orders * (SELECT count(DISTINCT sls_ord_num) FROM contents) / (orders_a * orders_b) AS lift
FROM contents a JOIN contents b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
