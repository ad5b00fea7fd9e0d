-- uses: vehicle_contacts, customers_clean, customer_addresses_latest
SELECT shown AS vin, seen AS last_seen, (DATE '2026-01-01' - seen)::INT AS days_since, customer_id, customer_name,
       coalesce(address, '-') AS address
FROM (
    SELECT *, min(vin) OVER (PARTITION BY vin_key) AS shown
    FROM vehicle_contacts
    WHERE seen < DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY vin_key ORDER BY seen DESC, is_sale DESC, customer_id DESC NULLS LAST) = 1
)
LEFT JOIN customer_addresses_latest USING (customer_id)
LEFT JOIN customers_clean ON id = customer_id
WHERE days_since > 180
