-- Cleansed ERP countries.
SELECT translate(cid, '-', '') AS cid, cleansed AS cntry FROM $normalize_country
