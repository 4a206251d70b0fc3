-- Customer ids grouped by chains of shared numbers.
WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id,
        nullif(cst_key.trim(' ').translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS number
    FROM $drop_null_keys
), reached (customer_id, cst_id) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT customer_id, other.cst_id FROM reached JOIN numbers own USING (cst_id) JOIN numbers other USING (number)
)
SELECT customer_id, min(cst_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
