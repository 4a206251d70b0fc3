-- Raw measures and the repaired price.
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, repaired_price AS cleansed FROM $repaired_sales
