-- Raw product versions with the end that the next version gives them.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY prd_key, prd_start_dt, prd_id, prd_nm, prd_cost, prd_line, prd_end_dt) AS n
    FROM crm_prd_info
)
SELECT this.* EXCLUDE (n), successor.prd_start_dt - 1 AS derived_end_dt
FROM numbered this
LEFT JOIN numbered successor ON successor.n = this.n + 1 AND successor.prd_key IS NOT DISTINCT FROM this.prd_key
