-- The state of the dates in both sales extracts.
WITH both_extracts AS (
    SELECT *, 'crm_prd_sales_details' AS table_name FROM crm_prd_sales_details
    UNION ALL SELECT *, 'crm_sales_delta' FROM crm_sales_delta
), lines AS (
    WITH crm_prd_sales_details AS (FROM both_extracts) FROM $repaired_sales
), dates (table_name, order_day, column_name, number, parsed) AS (
    SELECT table_name, order_day, 'sls_order_dt', sls_order_dt, order_day FROM lines
    UNION ALL SELECT table_name, order_day, 'sls_ship_dt', sls_ship_dt, ship_day FROM lines
    UNION ALL SELECT table_name, order_day, 'sls_due_dt', sls_due_dt, due_day FROM lines
)
SELECT table_name, column_name,
    CASE
        WHEN number ISNULL THEN 'missing'
        WHEN number = 0 THEN 'zero'
        WHEN length(number::TEXT) <> 8 THEN 'wrong_length'
        WHEN parsed ISNULL THEN 'impossible'
        WHEN parsed < order_day THEN 'before_order'
        ELSE 'ok'
    END AS date_state,
    count(*) AS line_count, min(number) AS min_value, max(number) AS max_value
FROM dates
GROUP BY ALL
