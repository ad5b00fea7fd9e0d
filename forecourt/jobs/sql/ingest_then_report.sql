-- uses: service_lines, ingest_addresses
SELECT periode, vin, customer_name, coalesce(address, '-') AS address, count_service, priority
FROM service_lines
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, address
    FROM ingest_addresses
    ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST, id DESC
) USING (customer_id)
