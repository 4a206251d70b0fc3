-- The raw product versions after the next extract.
FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id) UNION ALL FROM crm_prd_delta
