-- The next sales extract, unchanged.
SELECT * FROM crm_sales_delta
