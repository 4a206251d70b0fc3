-- Each product's yearly revenue against the year before and its mean.
WITH years AS (
    SELECT product_key, year(order_date)::INT AS order_year, product_number,
        ifnull(sum(sales_amount), 0)::BIGINT AS revenue
    FROM $wide_sales
    WHERE product_key NOTNULL AND order_date NOTNULL
    GROUP BY ALL
)
SELECT this.*, earlier.revenue AS previous_revenue, this.revenue - earlier.revenue AS revenue_change,
    avg(this.revenue) OVER product AS mean_revenue,
    ['below', 'equal', 'above'][2 + sign(this.revenue * count(*) OVER product - sum(this.revenue) OVER product)]
        AS versus_mean
FROM years this
LEFT JOIN years earlier ON earlier.product_key = this.product_key AND earlier.order_year = this.order_year - 1
WINDOW product AS (PARTITION BY this.product_key)
