-- The customer numbers that belong to expired customers alone.
SELECT cst_key FROM crm_cust_info SEMI JOIN $expired_customer_ids USING (cst_id) WHERE cst_key NOTNULL
EXCEPT
SELECT cst_key FROM crm_cust_info ANTI JOIN $expired_customer_ids USING (cst_id) WHERE cst_id NOTNULL
