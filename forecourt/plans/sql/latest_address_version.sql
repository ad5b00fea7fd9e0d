SELECT DISTINCT ON (id) *
FROM customer_addresses_raw
ORDER BY created_at DESC, ingested_at DESC, source_file DESC, customer_id, address, city, province
