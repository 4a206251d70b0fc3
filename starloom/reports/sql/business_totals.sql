-- The headline figures.
SELECT count(*) AS line_count, ifnull(sum(sales_amount), 0)::BIGINT AS revenue,
    ifnull(sum(quantity), 0)::BIGINT AS units, avg(price) AS mean_price, count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_key) AS buyer_count, count(DISTINCT product_key) AS sold_product_count,
    (SELECT count(*) FROM $dim_customers) AS customer_count, (SELECT count(*) FROM $dim_products) AS product_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM $fact_sales
