-- The product feed, unchanged.
SELECT * FROM crm_prd_info
