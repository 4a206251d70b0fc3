-- The sound rows that each delivered file adds to, and removes from, the one before it.
WITH files AS (
    SELECT *, lag(delivery_date) OVER (PARTITION BY table_name ORDER BY delivery_date) AS previous_date
    FROM (SELECT DISTINCT delivery_date, table_name FROM csv_records JOIN $feed_layouts USING (file_name))
), copies AS (
    SELECT delivery_date AS day, table_name AS feed, field_values,
        row_number() OVER (PARTITION BY delivery_date, table_name, field_values) AS copy_no
    FROM $checked_records
    WHERE reason ISNULL
), counted AS (
    SELECT *,
        (SELECT count(*) FROM copies WHERE day = delivery_date AND feed = table_name) AS row_count,
        (SELECT count(*) FROM copies WHERE day = previous_date AND feed = table_name) AS earlier_rows,
        (
            SELECT count(*) FROM copies this JOIN copies earlier USING (feed, field_values, copy_no)
            WHERE this.day = delivery_date AND earlier.day = previous_date AND feed = table_name
        ) AS kept_rows
    FROM files
)
SELECT delivery_date, table_name, previous_date, row_count,
    row_count - kept_rows AS added_rows, earlier_rows - kept_rows AS removed_rows
FROM counted
