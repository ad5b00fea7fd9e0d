-- uses: latest_address_version
SELECT DISTINCT ON (customer_id) customer_id, id AS address_id, address, city, province, created_at
FROM latest_address_version
ORDER BY created_at DESC, id DESC
