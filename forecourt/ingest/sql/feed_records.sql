-- uses: csv_feed_scan
-- The readable records with typed ids and time. A number's decimal point is moved in its text, to stay exact.
WITH spelt AS (
    SELECT typed, unnest(regexp_extract(
        typed, '^[[:space:]]*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?[[:space:]]*$', ['sign', 'whole', 'part', 'power']
    ))
    FROM (SELECT id AS typed FROM csv_feed_scan UNION SELECT customer_id FROM csv_feed_scan)
), shifted AS (
    SELECT typed, sign, whole || part || repeat('0', 20) AS digits,
           least(greatest(length(whole) + coalesce(try_cast(power AS DOUBLE), 0), 0), length(digits))::INT AS point
    FROM spelt
    WHERE whole || part <> ''
), numbers AS (
    SELECT typed, trim(substr(digits, point + 1), '0') <> '' AS is_fraction,
           CASE WHEN NOT is_fraction THEN try_cast(sign || '0' || left(digits, point) AS BIGINT) END AS number
    FROM shifted
), converted AS (
    SELECT source_file, record.number AS id, owner.number AS customer_id, address, city, province,
           CASE WHEN regexp_full_match(
                    created_at,
                    '[[:space:]]*\d{4}(-\d\d-|/\d\d/)\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?[[:space:]]*'
                ) AND NOT regexp_matches(created_at, '0000[-/]')
                THEN try_cast(replace(regexp_extract(created_at, '\d.*\d'), '/', '-') AS TIMESTAMP)
           END AS created_at,
           record.is_fraction OR owner.is_fraction AS has_fraction
    FROM csv_feed_scan scanned
    LEFT JOIN numbers record ON record.typed = scanned.id
    LEFT JOIN numbers owner ON owner.typed = scanned.customer_id
)
SELECT * EXCLUDE (has_fraction),
       CASE WHEN has_fraction THEN 'fractional_id'
            WHEN id IS NULL THEN 'bad_id'
            WHEN customer_id IS NULL THEN 'bad_customer_id'
            WHEN created_at IS NULL THEN 'bad_created_at'
            ELSE 'valid' END AS verdict
FROM converted
