-- Revenue of every month with its trend.
WITH sold AS (SELECT date_trunc('month', order_date)::DATE AS order_month, sales_amount FROM $fact_sales),
months AS (
    SELECT order_month, ifnull(sum(sales_amount), 0)::BIGINT AS revenue
    FROM (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE FROM sold)
        AS calendar (order_month)
    LEFT JOIN sold USING (order_month)
    GROUP BY ALL
)
SELECT this.order_month, this.revenue,
    sum(earlier.revenue)::BIGINT AS running_revenue,
    (sum(earlier.revenue) FILTER (year(earlier.order_month) = year(this.order_month)))::BIGINT AS year_to_date,
    avg(earlier.revenue) FILTER (earlier.order_month >= this.order_month - INTERVAL 2 MONTH) AS moving_average,
    max((this.revenue - earlier.revenue) / nullif(earlier.revenue, 0))
        FILTER (earlier.order_month = this.order_month - INTERVAL 1 YEAR) AS yearly_growth
FROM months this JOIN months earlier ON earlier.order_month <= this.order_month
GROUP BY this.order_month, this.revenue
