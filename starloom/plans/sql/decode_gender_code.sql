-- Each CRM gender code and its label.
SELECT cst_id, cst_gndr, ifnull((SELECT crm_genders FROM $code_labels)[cst_gndr.trim(' ').upper()], 'n/a') AS cleansed
FROM crm_cust_info
