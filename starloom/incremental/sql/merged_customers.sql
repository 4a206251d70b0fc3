-- The customers after the next extract, with what the merge did.
WITH known AS $silver_customers, arrived AS (WITH crm_cust_info AS (FROM crm_cust_delta) FROM $silver_customers),
winners AS (
    SELECT DISTINCT ON (cst_id) * EXCLUDE (arrival)
    FROM (SELECT *, 1 AS arrival FROM known UNION ALL SELECT *, 2 FROM arrived)
    ORDER BY cst_create_date DESC NULLS FIRST, arrival DESC
)
SELECT winners.*,
    if(known.cst_id ISNULL, 'inserted', if(winners IS DISTINCT FROM known, 'updated', 'unchanged')) AS merge_action
FROM winners LEFT JOIN known ON known.cst_id = winners.cst_id
