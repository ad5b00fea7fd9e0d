-- uses: normalize_addresses, ingest_restart
WITH newest AS (
    SELECT DISTINCT ON (id) id, customer_id, address, city, province, created_at, TIMESTAMP '2026-01-01' AS updated_at
    FROM ingest_restart
    WHERE EXISTS (FROM normalize_addresses)
    ORDER BY created_at DESC, ingested_at DESC, source_file DESC, customer_id, address, city, province
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM customer_addresses ANTI JOIN newest USING (id)
