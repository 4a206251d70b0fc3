-- Each ERP customer id and its CRM number.
SELECT cid, regexp_replace(cid, '^NAS', '') AS cleansed FROM erp_cust_az12
