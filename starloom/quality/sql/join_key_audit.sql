-- Lookup keys that occur more than once.
SELECT lookup_name, key_value, copies, ifnull(referring_rows, 0) AS referring_rows
FROM (SELECT *, count(key_value) AS copies FROM $looked_up_keys GROUP BY ALL)
LEFT JOIN $referring_keys USING (lookup_name, key_value)
WHERE copies > 1
