-- Each buyer's recency, frequency and spending with their quintile scores.
SELECT sls_cust_id AS customer_id, (DATE '2025-06-15' - max(sls_order_dt))::INT AS recency_days,
    count(DISTINCT sls_ord_num) AS order_count, ifnull(sum(sls_sales), 0)::BIGINT AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM $silver_sales
WHERE sls_cust_id NOTNULL AND sls_order_dt <= DATE '2025-06-15'
GROUP BY sls_cust_id
