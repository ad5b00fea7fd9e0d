-- Each pending address file as a list of records, each a list of fields.
SELECT file_name AS source_file, arrived_at, records[1] AS header, records[2:] AS body,
       nullif(array_to_string(list_filter(
           ['id', 'customer_id', 'address', 'city', 'province', 'created_at'],
           lambda name: NOT list_contains(records[1], name)
       ), ','), '') AS missing,
       CASE WHEN len(records) = 0 THEN 'empty_file'
            WHEN missing IS NOT NULL THEN 'missing_columns'
            WHEN list_max(list_transform(records, lambda fields: len(fields))) > len(header) THEN 'surplus_fields'
       END AS fault
FROM (
    SELECT *, list_transform(
        list_filter(
            regexp_extract_all(regexp_replace(content, '^\x{feff}', ''), '(?:"[^"]*"|[^"\r\n])+'),
            lambda line: trim(line, ' ') <> ''
        ),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        )
    ) AS records
    FROM address_files
    WHERE file_name GLOB 'customer_addresses_*.csv'
)
