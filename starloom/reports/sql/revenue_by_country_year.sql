-- Sales per customer country and order year.
SELECT country, year(order_date)::INT AS order_year, count(*) AS line_count,
    count(DISTINCT order_number) AS order_count,
    ifnull(sum(sales_amount), 0)::BIGINT AS revenue, ifnull(sum(quantity), 0)::BIGINT AS units,
    revenue / nullif(sum(revenue) OVER (PARTITION BY order_year), 0) AS year_share
FROM $wide_sales
GROUP BY country, order_year
