-- Pairs of customers with a common birth date and names at most one edit apart.
-- Names are compared as lists of characters, because the built-in edit distance counts bytes.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, string_split(lower(cst_firstname || ' ' || cst_lastname), '') AS letters
    FROM $join_demographics
    WHERE cst_firstname <> '' AND cst_lastname <> '' AND bdate <> DATE '1900-01-01'
), compared AS (
    SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, a.bdate, a.letters AS x, b.letters AS y,
        [i FOR i IN generate_series(1, len(a.letters) + 1) IF a.letters[i] IS DISTINCT FROM b.letters[i]][1] AS fork
    FROM people a JOIN people b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
)
SELECT customer_id_a, customer_id_b, (x <> y)::INT AS name_distance, min(bdate) AS birthdate
FROM compared
WHERE x = y OR x[fork + 1:] = y[fork + 1:] OR x[fork:] = y[fork + 1:] OR x[fork + 1:] = y[fork:]
GROUP BY ALL
