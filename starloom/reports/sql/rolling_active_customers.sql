-- New and recently active buyers on every day.
WITH visits AS (
    SELECT DISTINCT sls_cust_id AS buyer, sls_order_dt AS visit, min(visit) OVER (PARTITION BY buyer) AS first_visit
    FROM $silver_sales
    WHERE sls_cust_id NOTNULL AND sls_order_dt NOTNULL
), calendar AS (
    SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS calendar_date FROM visits
)
SELECT calendar_date,
    count(DISTINCT buyer) FILTER (first_visit = calendar_date) AS new_customers,
    count(DISTINCT buyer) FILTER (visit = calendar_date) AS active_1d,
    count(DISTINCT buyer) FILTER (visit > calendar_date - 30) AS active_30d,
    count(DISTINCT buyer) AS active_365d
FROM calendar LEFT JOIN visits ON visit BETWEEN calendar_date - 364 AND calendar_date
GROUP BY ALL
