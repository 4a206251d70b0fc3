-- Customer numbers that one of the three sources lacks.
SELECT cid AS customer_number, ifnull(COLUMNS('_rows'), 0), customer_id
FROM (SELECT cst_key AS cid, count(*) AS crm_rows, min(cst_id) AS customer_id FROM $silver_customers GROUP BY ALL)
FULL JOIN (SELECT cid, count(*) AS demographic_rows FROM $silver_demographics GROUP BY ALL) USING (cid)
FULL JOIN (SELECT cid, count(*) AS location_rows FROM $silver_locations GROUP BY ALL) USING (cid)
WHERE cid NOTNULL AND (crm_rows + demographic_rows + location_rows) ISNULL
