-- The columns of the six feeds, with the rows of their tables.
SELECT 'bronze' AS layer, table_name, column_name, ordinal_position::INT AS column_no,
    MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'VARCHAR': 'string', 'DATE': 'date'}[data_type] AS data_type,
    ifnull(row_count, 0) AS row_count
FROM information_schema.columns
SEMI JOIN $feed_layouts USING (table_name)
LEFT JOIN $bronze_column_counts USING (table_name, column_name)
