-- Both genders of each customer and the chosen one.
SELECT cst_id, cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender FROM $join_demographics
