-- The customer dimension.
WITH attributes (
    customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM $join_demographics LEFT JOIN $silver_locations ON cid = cst_key
)
SELECT row_number() OVER (ORDER BY customer_id, country, gender, birthdate) AS customer_key, * FROM attributes
