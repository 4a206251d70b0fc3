-- Each archived data record with its typed values and, if it is bad, the reason.
WITH split AS (
    SELECT *, [
        if(field = '', NULL, field.regexp_replace('"((?:[^"]|"")*)"', '\1', 'g').replace('""', '"'))
        FOR field IN regexp_extract_all(record_text || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM csv_records JOIN $feed_layouts USING (file_name)
    WHERE record_no <> 1
), typed AS (
    SELECT *, list_transform(fields, lambda field, i: CASE
        WHEN kinds[i] = 'VARCHAR' THEN field
        WHEN kinds[i] = 'INTEGER' AND field SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(field AS INT)::TEXT
        WHEN kinds[i] = 'BIGINT' AND field SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(field AS BIGINT)::TEXT
        WHEN kinds[i] = 'DATE' AND field SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND field NOT LIKE '%0000-%'
            THEN try_cast(field AS DATE)::TEXT
    END) AS field_values
    FROM split
)
SELECT *,
    list_filter(names, lambda name, i: fields[i] NOTNULL AND field_values[i] ISNULL)[1] AS bad_column,
    CASE
        WHEN len(string_split(record_text, '"')) % 2 = 0 THEN 'open_quote'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN bad_column NOTNULL THEN 'bad_value'
    END AS reason
FROM typed
