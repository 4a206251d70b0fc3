-- The purchases of each customer.
SELECT customer_key, customer_id, country, count(DISTINCT order_number) AS order_count,
    count(DISTINCT product_key) AS product_count, ifnull(sum(sales_amount), 0)::BIGINT AS revenue,
    ifnull(sum(quantity), 0)::BIGINT AS units, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (DATE '2025-06-15' - last_order_date)::INT AS recency_days, revenue / nullif(order_count, 0) AS revenue_per_order,
    rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS country_rank
FROM $dim_customers LEFT JOIN $fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, country
