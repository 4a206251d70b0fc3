-- Raw sales lines with the reason, if any, that they would abort a load.
SELECT COLUMNS('^sls_'),
    CASE
        WHEN length(sls_order_dt::TEXT) = 8 AND order_day ISNULL THEN 'order_date'
        WHEN length(sls_ship_dt::TEXT) = 8 AND ship_day ISNULL THEN 'ship_date'
        WHEN length(sls_due_dt::TEXT) = 8 AND due_day ISNULL THEN 'due_date'
        WHEN greatest(abs(sls_price::BIGINT), expected, if(sls_price > 0, 0, abs(sls_sales::BIGINT))) > 2147483647
            OR expected < -2147483648 THEN 'overflow'
    END AS reason
FROM $repaired_sales
