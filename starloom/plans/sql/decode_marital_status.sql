-- Each marital status code and its label.
SELECT cst_id, cst_marital_status,
    ifnull((SELECT marital_statuses FROM $code_labels)[cst_marital_status.trim(' ').upper()], 'n/a') AS cleansed
FROM crm_cust_info
