-- The raw record that stands for each customer.
SELECT DISTINCT ON (cst_id) *
FROM $drop_null_keys
ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
