-- Every state of each customer with its validity range.
WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date) *
    FROM (FROM crm_cust_info UNION ALL FROM crm_cust_delta)
    WHERE cst_id NOTNULL AND cst_create_date NOTNULL
    ORDER BY ALL
), changes AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM (WITH crm_cust_info AS (FROM daily) FROM $tidy_customers)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER in_time)::INT AS version_no, * EXCLUDE (cst_id, cst_create_date, state),
    cst_create_date AS valid_from, lead(cst_create_date) OVER in_time - 1 AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY cst_create_date)
