-- Each raw spelling of the coded columns.
WITH cells (column_name, raw_value, label) AS (
    SELECT 'cst_marital_status', cst_marital_status, cleansed FROM $decode_marital_status
    UNION ALL SELECT 'cst_gndr', cst_gndr, cleansed FROM $decode_gender_code
    UNION ALL SELECT 'prd_line', prd_line, cleansed FROM $decode_product_line
    UNION ALL SELECT 'gen', gen, cleansed FROM $normalize_gender
    UNION ALL SELECT 'cntry', cntry, cleansed FROM $normalize_country
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS row_share
FROM (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL)
