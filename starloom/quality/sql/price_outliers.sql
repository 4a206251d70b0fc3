-- Lines priced over three times, or under a third of, their product's median.
WITH priced AS (FROM $silver_sales WHERE sls_price > 0),
medians AS (
    SELECT sls_prd_key, list(sls_price).list_sort()[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY ALL
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_price, median_price
FROM priced JOIN medians USING (sls_prd_key)
WHERE sls_price > 3 * median_price::BIGINT OR 3 * sls_price::BIGINT < median_price
