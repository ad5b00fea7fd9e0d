WITH versions AS (
    SELECT DISTINCT ON (id, created_at) *, [customer_id::VARCHAR, address, city, province] AS content
    FROM customer_addresses_raw
    ORDER BY ingested_at DESC, source_file DESC, customer_id, address, city, province
), changes AS (
    FROM versions QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY created_at)
)
SELECT id, (row_number() OVER in_time)::INT AS period_no, customer_id, address, city, province,
       created_at AS valid_from, lead(created_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY created_at)
