-- The product dimension.
WITH attributes (
    product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line,
    start_date
) AS (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM $join_category
    WHERE prd_end_dt ISNULL
)
SELECT row_number() OVER (
    ORDER BY start_date, product_number, product_id, product_name, category_id, category, subcategory, maintenance,
        cost, product_line
) AS product_key, *
FROM attributes
