-- Sound and bad archived records per delivery and feed.
SELECT delivery_date, table_name, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows
FROM $checked_records
GROUP BY ALL
