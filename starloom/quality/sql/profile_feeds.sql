-- The profile of every raw column.
WITH counted AS (
    SELECT table_name, column_name, cell, sum(weight)::BIGINT AS n,
        if(column_name IN (SELECT name FROM $typed_columns WHERE kind <> 'DATE'), try_cast(cell AS BIGINT), 0) AS number
    FROM $bronze_cells
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(cell ISNULL, n, 0))::BIGINT AS null_count,
    sum(if(cell SIMILAR TO ' *', n, 0))::BIGINT AS blank_count,
    sum(if(cell NOT SIMILAR TO ' *' AND (cell LIKE ' %' OR cell LIKE '% '), n, 0))::BIGINT AS padded_count,
    count(cell) AS distinct_count,
    any_value(cell ORDER BY number, cell) AS min_value,
    any_value(cell ORDER BY number DESC, cell DESC) AS max_value,
    any_value(cell ORDER BY n DESC, number, cell) AS top_value,
    max(if(cell ISNULL, 0, n)) AS top_count
FROM counted
GROUP BY ALL
