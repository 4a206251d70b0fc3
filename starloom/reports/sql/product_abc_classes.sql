-- Products classed by their cumulative share of revenue.
WITH earning AS (
    SELECT product_key, product_number, sum(sales_amount)::BIGINT AS revenue
    FROM $wide_sales
    WHERE product_key NOTNULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(revenue) OVER best_first AS reached,
        sum(revenue) OVER () AS overall
    FROM earning
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT * EXCLUDE (reached, overall), reached / overall AS cumulative_share,
    if(5 * (reached - revenue) < 4 * overall, 'A', if(20 * (reached - revenue) < 19 * overall, 'B', 'C')) AS abc_class
FROM ranked
