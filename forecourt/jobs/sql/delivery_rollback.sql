-- uses: upsert_latest
WITH marked AS (
    SELECT *, ingested_at >= '2025-07-01' AND ingested_at < '2025-10-01' AS is_withdrawn FROM customer_addresses_raw
),
affected AS (SELECT id FROM marked WHERE is_withdrawn)
SELECT * FROM upsert_latest ANTI JOIN affected USING (id)
UNION ALL
(
    SELECT DISTINCT ON (id) id, customer_id, address, city, province, created_at, TIMESTAMP '2026-01-02'
    FROM marked SEMI JOIN affected USING (id)
    WHERE NOT is_withdrawn
    ORDER BY created_at DESC, ingested_at DESC, source_file DESC, customer_id, address, city, province
)
