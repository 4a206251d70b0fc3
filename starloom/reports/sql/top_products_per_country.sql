-- The ten best-selling products of each country and category.
SELECT country, category,
    row_number() OVER (PARTITION BY country, category ORDER BY revenue DESC, product_number)::INT AS sales_rank,
    product_number, revenue
FROM (
    SELECT country, category, product_number, ifnull(sum(sales_amount), 0)::BIGINT AS revenue
    FROM $wide_sales
    WHERE product_key NOTNULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
