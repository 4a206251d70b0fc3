-- Days to ship per country and month.
SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
    count(*) FILTER (ship_date > due_date) AS late_count, late_count / line_count AS late_rate,
    avg(ship_date - order_date) AS mean_days,
    list(ship_date - order_date).list_sort()[(line_count * 50 + 99) // 100]::INT AS median_days,
    list(ship_date - order_date).list_sort()[(line_count * 95 + 99) // 100]::INT AS p95_days
FROM $wide_sales
WHERE ship_date >= order_date AND due_date NOTNULL
GROUP BY country, order_month
