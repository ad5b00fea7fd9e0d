-- uses: feed_records
-- Each file's distinct valid records with tidy text, whether or not the file is accepted.
WITH stripped AS (
    SELECT source_file, id, customer_id, created_at,
           regexp_replace(
               CASE WHEN COLUMNS('^(address|city|province)$') NOT IN (
                        'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
                    ) THEN COLUMNS('^(address|city|province)$') ELSE '' END,
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           ) AS '\1'
    FROM feed_records
    WHERE verdict = 'valid'
)
SELECT DISTINCT id, customer_id, address,
       array_to_string(list_transform(
           regexp_extract_all(COLUMNS('^(city|province)$'), '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.'),
           lambda run: upper(run[1]) || lower(run[2:])
       ), '') AS '\1',
       created_at, source_file
FROM stripped
