-- uses: vehicle_contacts
WITH RECURSIVE pairs AS (
    SELECT DISTINCT vin_key, customer_id FROM vehicle_contacts WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM pairs a
    JOIN pairs b USING (vin_key)
    WHERE vin_key NOT IN ('', '0', 'TANPA-NOMOR')
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
