-- Open and overdue lines at the end of every day.
WITH lines AS $silver_sales, calendar AS (
    SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM lines
)
SELECT calendar_date, count(sls_order_dt) AS open_lines, ifnull(sum(sls_sales), 0)::BIGINT AS open_amount,
    count(*) FILTER (sls_due_dt < calendar_date) AS overdue_lines
FROM calendar LEFT JOIN lines ON sls_order_dt <= calendar_date AND calendar_date < ifnull(sls_ship_dt, 'infinity')
GROUP BY ALL
