-- All customer records with trimmed names and decoded codes.
SELECT * REPLACE (
    ifnull((SELECT marital_statuses FROM $code_labels)[cst_marital_status.trim(' ').upper()], 'n/a')
        AS cst_marital_status,
    ifnull((SELECT crm_genders FROM $code_labels)[cst_gndr.trim(' ').upper()], 'n/a') AS cst_gndr
)
FROM $trim_columns
