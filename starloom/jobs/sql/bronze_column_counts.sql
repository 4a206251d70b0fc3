-- Rows, nulls, different values and characters of each column of the six feeds.
SELECT table_name, column_name, sum(weight)::BIGINT AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    ifnull(sum(length(cell)) FILTER (column_name NOT IN (SELECT name FROM $typed_columns)), 0)::BIGINT AS char_count
FROM $bronze_cells
GROUP BY ALL
