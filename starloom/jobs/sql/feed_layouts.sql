-- Each feed's file, with the names and types of its columns.
SELECT file_name, table_name,
    list(column_name ORDER BY ordinal_position) AS names, list(data_type ORDER BY ordinal_position) AS kinds
FROM (
    VALUES
        ('source_crm/cust_info.csv', 'crm_cust_info'),
        ('source_crm/prd_info.csv', 'crm_prd_info'),
        ('source_crm/sales_details.csv', 'crm_prd_sales_details'),
        ('source_erp/CUST_AZ12.csv', 'erp_cust_az12'),
        ('source_erp/LOC_A101.csv', 'erp_loc_a101'),
        ('source_erp/PX_CAT_G1V2.csv', 'erp_px_cat_g1v2')
) AS files (file_name, table_name)
JOIN information_schema.columns USING (table_name)
GROUP BY ALL
