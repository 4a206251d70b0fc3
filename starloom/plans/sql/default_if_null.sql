-- Each cost, and the same with 0 for a missing one.
SELECT prd_id, prd_cost, ifnull(prd_cost, 0) AS cleansed FROM crm_prd_info
