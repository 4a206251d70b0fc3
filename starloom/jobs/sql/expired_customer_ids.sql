-- The customers with neither a record nor an order in the last three years.
SELECT cst_id
FROM (SELECT cst_id, max(cst_create_date) AS saved FROM crm_cust_info WHERE cst_id NOTNULL GROUP BY ALL)
LEFT JOIN (SELECT sls_cust_id AS cst_id, max(sls_order_dt) AS ordered FROM $silver_sales GROUP BY ALL) USING (cst_id)
WHERE greatest(saved, ordered) < DATE '2022-06-15'
