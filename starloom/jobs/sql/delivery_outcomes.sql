-- What each bronze table holds after each delivery was attempted.
WITH counts AS $record_counts,
verdicts AS (
    SELECT delivery_date,
        count(DISTINCT table_name) = 6
            AND delivery_date NOT IN (SELECT delivery_date FROM counts WHERE rejected_rows > 0) AS sound
    FROM csv_records LEFT JOIN $feed_layouts USING (file_name)
    GROUP BY delivery_date
), attempts AS (
    SELECT *, max(delivery_date) FILTER (sound) OVER (ORDER BY delivery_date) AS serving_date FROM verdicts
)
SELECT attempts.delivery_date, feeds.table_name, if(sound, 'loaded', 'failed') AS status, serving_date,
    ifnull(loaded_rows, 0) AS row_count
FROM attempts CROSS JOIN $feed_layouts AS feeds
LEFT JOIN counts ON counts.delivery_date = serving_date AND counts.table_name = feeds.table_name
