-- Each ERP location id and its CRM number.
SELECT cid, translate(cid, '-', '') AS cleansed FROM erp_loc_a101
