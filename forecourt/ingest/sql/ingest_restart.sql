-- uses: normalize_addresses
SELECT * FROM customer_addresses_raw
UNION ALL BY NAME
SELECT *, TIMESTAMP '2026-01-01' AS ingested_at FROM normalize_addresses
