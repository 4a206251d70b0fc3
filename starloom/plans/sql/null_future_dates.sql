-- Each birth date, and the same if it is past.
SELECT cid, bdate, if(bdate < DATE '2025-06-15', bdate, NULL) AS cleansed FROM erp_cust_az12
