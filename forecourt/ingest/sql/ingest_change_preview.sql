-- uses: normalize_addresses, ingest_addresses
SELECT id, incoming_rows,
       CASE WHEN was.id IS NULL THEN 'insert'
            WHEN was.customer_id <> becomes.customer_id THEN 'reassign'
            WHEN [was.address, was.city, was.province]
                IS DISTINCT FROM [becomes.address, becomes.city, becomes.province] THEN 'update'
            WHEN was.created_at IS DISTINCT FROM becomes.created_at THEN 'touch'
            ELSE 'unchanged' END AS action,
       was.customer_id AS old_customer_id, was.address AS old_address,
       becomes.customer_id AS new_customer_id, becomes.address AS new_address
FROM (SELECT id, count(*) AS incoming_rows FROM normalize_addresses GROUP BY id)
JOIN ingest_addresses becomes USING (id)
LEFT JOIN customer_addresses was USING (id)
