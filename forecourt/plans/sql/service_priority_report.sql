-- uses: service_lines, customer_addresses_latest
SELECT periode, vin, customer_name, coalesce(address, '-') AS address, count_service, priority
FROM service_lines
LEFT JOIN customer_addresses_latest USING (customer_id)
