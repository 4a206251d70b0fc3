-- Each month's sales in bronze, silver and gold.
WITH source AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month, count(*) AS source_rows,
        ifnull(sum(sls_sales), 0)::BIGINT AS bronze_amount, ifnull(sum(repaired_amount), 0)::BIGINT AS silver_amount
    FROM $repaired_sales
    GROUP BY ALL
), fact AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_rows,
        ifnull(sum(sales_amount), 0)::BIGINT AS gold_amount,
        ifnull(sum(sales_amount) FILTER (product_key ISNULL OR customer_key ISNULL), 0)::BIGINT AS unmatched_amount
    FROM $fact_sales
    GROUP BY ALL
)
SELECT order_month, source_rows, gold_rows, bronze_amount, silver_amount, gold_amount,
    silver_amount - bronze_amount AS repair_effect, gold_amount - silver_amount AS join_effect, unmatched_amount
FROM source JOIN fact ON fact_month IS NOT DISTINCT FROM order_month
