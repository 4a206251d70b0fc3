-- The effect of the repairs per state of amount and price.
SELECT
    ifnull(['negative', 'zero', if(sls_sales <> expected, 'mismatch', 'ok')][sign(sls_sales) + 2], 'missing')
        AS amount_state,
    ifnull(['negative', 'zero', 'ok'][sign(sls_price) + 2], 'missing') AS price_state,
    count(*) AS line_count,
    ifnull(sum(sls_sales), 0)::BIGINT AS raw_amount,
    ifnull(sum(lines.repaired_amount), 0)::BIGINT AS repaired_amount,
    count(*) - count(*) FILTER (lines.repaired_amount = sls_quantity * repaired_price) AS inconsistent_count
FROM $repaired_sales AS lines
GROUP BY ALL
