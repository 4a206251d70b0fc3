-- How the next extract changes the product dimension.
WITH corrected AS $corrected_product_versions, both_loads AS (
    SELECT *, 1 AS load_no FROM $dim_products
    UNION ALL SELECT *, 2 FROM (WITH crm_prd_info AS (FROM corrected) FROM $dim_products)
), described AS (
    SELECT *,
        (product_id, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date)
            AS description
    FROM both_loads
), products AS (
    SELECT product_number,
        min(product_key) FILTER (load_no = 1) AS old_key, min(product_key) FILTER (load_no = 2) AS new_key,
        list_sort(list(description) FILTER (load_no = 1)) AS old_rows,
        list_sort(list(description) FILTER (load_no = 2)) AS new_rows
    FROM described
    GROUP BY ALL
)
SELECT product_number,
    CASE
        WHEN old_key ISNULL THEN 'added'
        WHEN new_key ISNULL THEN 'removed'
        WHEN old_rows IS DISTINCT FROM new_rows THEN 'changed'
        WHEN old_key <> new_key THEN 'renumbered'
    END AS change_type,
    old_key, new_key
FROM products
WHERE change_type NOTNULL
