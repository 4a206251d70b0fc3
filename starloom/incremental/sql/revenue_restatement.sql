-- Revenue before and after the next extract, and the three reasons for the difference.
WITH old AS (
    WITH crm_cust_delta AS (FROM crm_cust_info LIMIT 0), crm_prd_delta AS (FROM crm_prd_info LIMIT 0),
        crm_sales_delta AS (FROM crm_prd_sales_details LIMIT 0), erp_loc_delta AS (FROM erp_loc_a101 LIMIT 0),
        erp_px_cat_delta AS (FROM erp_px_cat_g1v2 LIMIT 0)
    FROM $merged_star
), added AS (WITH crm_prd_sales_details AS (FROM crm_sales_delta LIMIT 0) FROM $merged_star),
amounts AS (
    SELECT *, sales_amount AS old_amount,
        if(order_number IN (SELECT order_number FROM added), -sales_amount::BIGINT, 0) AS restated
    FROM old
    UNION ALL BY NAME
    SELECT *, if(order_number IN (SELECT order_number FROM old), sales_amount, 0) AS restated,
        if(order_number IN (SELECT order_number FROM old), 0, sales_amount) AS first_seen
    FROM added
    UNION ALL BY NAME
    SELECT *, sales_amount AS new_amount FROM $merged_star
)
SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
    ifnull(sum(old_amount), 0)::BIGINT AS old_revenue,
    ifnull(sum(first_seen), 0)::BIGINT AS new_order_effect,
    ifnull(sum(restated), 0)::BIGINT AS restated_effect,
    ifnull(sum(new_amount), 0)::BIGINT - old_revenue - new_order_effect - restated_effect AS reclassified_effect,
    ifnull(sum(new_amount), 0)::BIGINT AS new_revenue
FROM amounts
GROUP BY 1, 2, 3
