-- uses: latest_address_version
SELECT id,
       CASE WHEN kept.id IS NULL THEN 'missing'
            WHEN newest.id IS NULL THEN 'no_history'
            WHEN kept.created_at IS NULL OR kept.created_at < newest.created_at THEN 'stale'
            WHEN kept.created_at > newest.created_at THEN 'ahead'
            WHEN kept.customer_id <> newest.customer_id OR kept.address IS DISTINCT FROM newest.address
                OR kept.city IS DISTINCT FROM newest.city OR kept.province IS DISTINCT FROM newest.province
                THEN 'edited'
       END AS status,
       kept.created_at AS current_created_at,
       newest.created_at AS history_created_at
FROM customer_addresses kept
FULL JOIN latest_address_version newest USING (id)
WHERE status IS NOT NULL
