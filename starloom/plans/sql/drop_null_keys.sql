-- Customer records that have an id.
FROM crm_cust_info WHERE cst_id NOTNULL
