-- Sets of subcategories that many orders hold, grown one item at a time.
WITH RECURSIVE contents AS (
    SELECT DISTINCT sls_ord_num, subcategory
    FROM crm_prd_sales_details JOIN $dim_products ON product_number = sls_prd_key
    WHERE sls_ord_num NOTNULL AND subcategory NOTNULL
), baskets AS (
    SELECT count(DISTINCT sls_ord_num) FROM contents
), held (sls_ord_num, subcategories) AS (
    SELECT DISTINCT sls_ord_num, []::TEXT[] FROM contents
    UNION ALL
    SELECT sls_ord_num, list_append(subcategories, subcategory) AS grown
    FROM held JOIN contents USING (sls_ord_num)
    WHERE ifnull(subcategory > subcategories[-1], true)
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, (FROM baskets) / 500)
)
SELECT subcategories, len(subcategories)::INT AS set_size, count(*) AS order_count,
    order_count / (FROM baskets) AS support
FROM held
WHERE len(subcategories) > 0
GROUP BY subcategories
