-- Each ERP country and its name.
SELECT cid, cntry, coalesce((SELECT countries FROM $code_labels)[cntry.trim(' ')], cntry.trim(' '), 'n/a') AS cleansed
FROM erp_loc_a101
