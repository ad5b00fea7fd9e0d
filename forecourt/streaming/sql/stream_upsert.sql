-- uses: normalize_addresses
WITH newest AS (
    SELECT DISTINCT ON (id) id, customer_id, address, city, province, created_at
    FROM (FROM customer_addresses_raw UNION ALL BY NAME FROM normalize_addresses)
    WHERE EXISTS (FROM normalize_addresses)
    ORDER BY created_at DESC, ingested_at DESC NULLS FIRST, source_file DESC, customer_id, address, city, province
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at) FROM customer_addresses ANTI JOIN newest USING (id)
