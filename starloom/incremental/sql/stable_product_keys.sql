-- The lasting key of each product number of both extracts.
SELECT product_number, row_number() OVER (ORDER BY min(late), product_number) AS product_key, min(late) AS is_new,
    row_number() OVER (ORDER BY product_number) AS renumbered_key
FROM (
    SELECT prd_key[7:] AS product_number, false AS late FROM crm_prd_info
    UNION ALL SELECT prd_key[7:], true FROM crm_prd_delta
)
WHERE product_number NOTNULL
GROUP BY product_number
