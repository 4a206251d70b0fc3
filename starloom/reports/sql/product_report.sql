-- The sales of each current product.
SELECT product_key, product_number, category, count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_key) AS buyer_count, count(DISTINCT strftime(order_date, '%Y-%m')) AS selling_months,
    ifnull(sum(sales_amount), 0)::BIGINT AS revenue, ifnull(sum(quantity), 0)::BIGINT AS units,
    max(order_date) AS last_order_date, revenue / nullif(units, 0) AS revenue_per_unit
FROM $dim_products LEFT JOIN $fact_sales USING (product_key)
GROUP BY product_key, product_number, category
