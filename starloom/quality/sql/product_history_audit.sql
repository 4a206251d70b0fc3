-- Products with an ambiguous history.
SELECT prd_key AS product_number, count(*) AS version_count,
    count(*) FILTER (prd_end_dt ISNULL) AS open_count,
    count(*) FILTER (prd_start_dt ISNULL) AS undated_count,
    count(*) FILTER (prd_end_dt < prd_start_dt) AS inverted_count,
    count(*) FILTER (prd_start_dt > DATE '2025-06-15') AS future_count,
    count(DISTINCT cat_id) AS category_count
FROM $silver_products
GROUP BY prd_key
HAVING open_count > 1 OR undated_count + inverted_count + future_count > 0
