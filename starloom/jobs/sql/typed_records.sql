-- The typed values of the sound archived records.
SELECT delivery_date, file_name, record_no, field_values FROM $checked_records WHERE reason ISNULL
