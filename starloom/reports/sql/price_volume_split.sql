-- Each category's growth over the same quarter a year earlier, split into price, volume and range.
WITH sold AS (
    SELECT category, product_key, date_trunc('quarter', order_date)::DATE AS order_quarter,
        sum(sales_amount) AS revenue, sum(quantity) AS units
    FROM $fact_sales JOIN $dim_products USING (product_key)
    WHERE order_date NOTNULL AND sales_amount NOTNULL AND quantity NOTNULL
    GROUP BY ALL
), earlier AS (SELECT * REPLACE ((order_quarter + INTERVAL 1 YEAR)::DATE AS order_quarter) FROM sold),
paired AS (
    SELECT ifnull(sold.category, earlier.category) AS category, order_quarter, sold.revenue AS amount,
        earlier.revenue AS previous,
        ifnull(sold.revenue > 0 AND sold.units > 0 AND earlier.revenue > 0 AND earlier.units > 0, false) AS comparable,
        sold.units * (earlier.revenue / earlier.units) AS at_old_price
    FROM sold FULL JOIN earlier USING (product_key, order_quarter)
)
SELECT category, order_quarter, sum(amount)::BIGINT AS revenue, sum(previous)::BIGINT AS previous_revenue,
    count(*) FILTER (comparable) AS comparable_products,
    sum(amount) FILTER (comparable) / sum(at_old_price) FILTER (comparable) AS price_index,
    sum(at_old_price) FILTER (comparable) / sum(previous) FILTER (comparable) AS volume_index,
    sum(if(comparable, 0, ifnull(amount, 0) - ifnull(previous, 0)))::BIGINT AS range_effect
FROM paired
GROUP BY ALL
HAVING count(amount) > 0 AND count(previous) > 0
