-- Raw measures and the repaired amount.
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, repaired_amount AS cleansed FROM $repaired_sales
