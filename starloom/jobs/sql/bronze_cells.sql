-- Every cell of the six feeds, as text. One more row of weight 0 keeps the columns of an empty feed in sight.
SELECT 'crm_cust_info' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT, 1 AS weight FROM crm_cust_info UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'crm_prd_info' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT, 1 AS weight FROM crm_prd_info UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'crm_prd_sales_details' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT, 1 AS weight FROM crm_prd_sales_details UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'erp_cust_az12' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT, 1 AS weight FROM erp_cust_az12 UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'erp_loc_a101' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT, 1 AS weight FROM erp_loc_a101 UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT, 1 AS weight FROM erp_px_cat_g1v2 UNION ALL BY NAME SELECT 0 AS weight)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
