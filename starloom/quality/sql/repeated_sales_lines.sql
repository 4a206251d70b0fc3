-- Sales lines that occur more than once.
SELECT *, sls_sales * (copies - 1) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM crm_prd_sales_details GROUP BY ALL)
WHERE copies > 1
