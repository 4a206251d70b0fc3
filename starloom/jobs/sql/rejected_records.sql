-- The archived records that would abort a bronze load.
SELECT delivery_date, file_name, record_no, reason, if(reason = 'bad_value', bad_column, NULL) AS column_name,
    record_text
FROM $checked_records
WHERE reason NOTNULL
