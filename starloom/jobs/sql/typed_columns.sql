-- The feeds' columns that aren't text.
SELECT DISTINCT column_name AS name, data_type AS kind
FROM information_schema.columns
WHERE table_name SIMILAR TO '(crm|erp)_.*' AND data_type <> 'VARCHAR'
