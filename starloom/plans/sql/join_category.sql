-- Product versions with their ERP categories.
SELECT * EXCLUDE (id) FROM $silver_products LEFT JOIN $silver_categories ON id = cat_id
