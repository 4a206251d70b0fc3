-- Customers with their ERP birth dates and genders.
SELECT * EXCLUDE (cid) FROM $silver_customers LEFT JOIN $silver_demographics ON cid = cst_key
