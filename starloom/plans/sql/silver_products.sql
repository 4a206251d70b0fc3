-- Cleansed product versions with their validity ranges.
SELECT prd_id, translate(prd_key[:5], '-', '_') AS cat_id, * EXCLUDE (prd_id, derived_end_dt) REPLACE (
    prd_key[7:] AS prd_key,
    ifnull(prd_cost, 0) AS prd_cost,
    ifnull((SELECT product_lines FROM $code_labels)[prd_line.trim(' ').upper()], 'n/a') AS prd_line,
    derived_end_dt AS prd_end_dt
)
FROM $close_validity_ranges
