-- Each ERP gender and its label.
SELECT cid, gen, ifnull((SELECT erp_genders FROM $code_labels)[gen.trim(' ').upper()], 'n/a') AS cleansed
FROM erp_cust_az12
