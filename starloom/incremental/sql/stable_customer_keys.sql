-- The lasting key of each customer of both extracts.
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(late), cst_id) AS customer_key, min(late) AS is_new,
    row_number() OVER (ORDER BY cst_id) AS renumbered_key
FROM (SELECT cst_id, false AS late FROM crm_cust_info UNION ALL SELECT cst_id, true FROM crm_cust_delta)
WHERE cst_id NOTNULL
GROUP BY cst_id
