-- Customers with their ERP countries.
SELECT * EXCLUDE (cid) FROM $silver_customers LEFT JOIN $silver_locations ON cid = cst_key
