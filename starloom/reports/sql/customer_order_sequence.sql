-- Each customer's orders in time.
SELECT order_number, customer_id, order_date, revenue, row_number() OVER in_time AS sequence_no,
    (order_date - lag(order_date) OVER in_time)::INT AS gap_days, (sum(revenue) OVER in_time)::BIGINT AS running_revenue
FROM $order_summary
WHERE customer_id NOTNULL AND order_date NOTNULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_number)
