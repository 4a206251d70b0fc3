-- Gross margin per product line, maintenance need and quarter.
SELECT product_line, maintenance, date_trunc('quarter', order_date)::DATE AS order_quarter,
    sum(sales_amount)::BIGINT AS revenue, sum(quantity::BIGINT * cost)::BIGINT AS goods_cost,
    revenue - goods_cost AS margin, margin / nullif(revenue, 0) AS margin_rate,
    count(*) FILTER (cost <= 0) AS uncosted_lines
FROM $wide_sales
WHERE product_key NOTNULL AND sales_amount NOTNULL AND quantity NOTNULL
GROUP BY product_line, maintenance, order_quarter
