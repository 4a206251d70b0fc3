-- Customers per pair of CRM and ERP gender.
SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender AS chosen_gender,
    concat(cst_gndr, gen) IN ('FemaleMale', 'MaleFemale') AS is_conflict, count(DISTINCT cst_id) AS customer_count
FROM $prefer_source
GROUP BY ALL
