-- Each product line code and its label.
SELECT prd_id, prd_line, ifnull((SELECT product_lines FROM $code_labels)[prd_line.trim(' ').upper()], 'n/a') AS cleansed
FROM crm_prd_info
