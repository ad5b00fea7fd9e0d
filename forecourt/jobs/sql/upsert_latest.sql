-- uses: latest_address_version
SELECT id, customer_id, address, city, province, created_at, TIMESTAMP '2026-01-01' AS updated_at
FROM latest_address_version
UNION ALL BY NAME
SELECT * FROM customer_addresses ANTI JOIN latest_address_version USING (id)
