-- Lines, revenue, customers and products of each order year.
SELECT year(order_date)::INT AS order_year, count(*) AS line_count, ifnull(sum(sales_amount), 0)::BIGINT AS revenue,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_number) AS product_count
FROM $wide_sales
GROUP BY ALL
