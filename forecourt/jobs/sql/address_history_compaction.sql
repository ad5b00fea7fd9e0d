SELECT id, customer_id, address, city, province, created_at,
       last(source_file ORDER BY ingested_at, source_file) AS source_file,
       max(ingested_at) AS ingested_at, min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM customer_addresses_raw
GROUP BY ALL
