-- Product versions without an end.
FROM $silver_products WHERE prd_end_dt ISNULL
