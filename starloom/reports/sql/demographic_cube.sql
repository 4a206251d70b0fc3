-- Sales for every combination of gender, marital status and age band.
WITH lines AS (
    SELECT customer_id, sales_amount, ifnull(gender, 'n/a') AS sex, ifnull(marital_status, 'n/a') AS status,
        floor((strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) / 10000) AS age,
        ifnull(['under 30', '30-44', '45-59', '60+'][1 + (age >= 30)::INT + (age >= 45)::INT + (age >= 60)::INT], 'n/a')
            AS band
    FROM $wide_sales
)
SELECT ifnull(sex, 'all') AS gender, ifnull(status, 'all') AS marital_status, ifnull(band, 'all') AS age_band,
    count(*) AS line_count, count(DISTINCT customer_id) AS buyer_count, ifnull(sum(sales_amount), 0)::BIGINT AS revenue
FROM lines
GROUP BY CUBE (sex, status, band)
HAVING line_count > 0
