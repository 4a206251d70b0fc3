-- Raw sales lines, each with its parsed dates and its repaired measures.
SELECT *,
    try(make_date(sls_order_dt // 10000, sls_order_dt // 100 % 100, sls_order_dt % 100)) AS any_order_day,
    try(make_date(sls_ship_dt // 10000, sls_ship_dt // 100 % 100, sls_ship_dt % 100)) AS any_ship_day,
    try(make_date(sls_due_dt // 10000, sls_due_dt // 100 % 100, sls_due_dt % 100)) AS any_due_day,
    if(year(any_order_day) BETWEEN 1000 AND 9999, any_order_day, NULL) AS order_day,
    if(year(any_ship_day) BETWEEN 1000 AND 9999, any_ship_day, NULL) AS ship_day,
    if(year(any_due_day) BETWEEN 1000 AND 9999, any_due_day, NULL) AS due_day,
    abs(sls_price::BIGINT) * sls_quantity AS expected,
    if(sls_sales > 0 AND sls_sales = ifnull(expected, sls_sales), sls_sales, expected) AS repaired_amount,
    if(sls_price > 0, sls_price, try(abs(sls_sales::BIGINT) // sls_quantity)) AS repaired_price
FROM crm_prd_sales_details
