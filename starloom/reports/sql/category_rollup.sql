-- Sales along the product hierarchy.
WITH levels AS (
    SELECT (3 - grouping(category) - grouping(subcategory) - grouping(product_number))::INT AS depth,
        category, subcategory, product_number, ifnull(sum(sales_amount), 0)::BIGINT AS revenue,
        ifnull(sum(quantity), 0)::BIGINT AS units, count(DISTINCT order_number) AS order_count
    FROM $wide_sales
    GROUP BY ROLLUP (category, subcategory, product_number)
    HAVING count(*) > 0
)
SELECT *, if(depth = 0, NULL, revenue / nullif(sum(revenue) OVER siblings, 0)) AS parent_share
FROM levels
WINDOW siblings AS (PARTITION BY depth, [category, subcategory][:greatest(depth - 1, 0)])
