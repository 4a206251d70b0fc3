-- The customer records that silver discards, and why.
WITH kept AS $latest_per_key, dropped AS (FROM crm_cust_info EXCEPT ALL FROM kept)
SELECT dropped.*,
    CASE
        WHEN dropped.cst_id ISNULL THEN 'no_id'
        WHEN dropped IS NOT DISTINCT FROM kept THEN 'repeat'
        WHEN dropped.cst_create_date IS NOT DISTINCT FROM kept.cst_create_date THEN 'tie'
        WHEN kept.cst_create_date ISNULL THEN 'beaten_by_undated'
        ELSE 'older'
    END AS reason
FROM dropped LEFT JOIN kept ON kept.cst_id = dropped.cst_id
