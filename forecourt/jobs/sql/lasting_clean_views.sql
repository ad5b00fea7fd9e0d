-- uses: customers_clean, sales_clean, after_sales_clean
-- The first copy of a sale or ticket is the same in both stages. The newest address has to be chosen in each.
WITH stages (stage, cut) AS (VALUES ('before', TIMESTAMP '2025-07-01'), ('after', TIMESTAMP 'infinity')),
candidates AS (
    SELECT 'customers_clean' AS view_name, created_at, dob::VARCHAR AS value FROM customers_clean
    UNION ALL SELECT 'sales_clean', created_at, price_amount::VARCHAR FROM sales_clean
    UNION ALL SELECT 'after_sales_clean', created_at, service_type FROM after_sales_clean
),
shown AS (
    SELECT stage, candidates.* FROM stages JOIN candidates ON created_at IS NULL OR created_at < cut
    UNION ALL
    (
        SELECT DISTINCT ON (stage, customer_id) stage, 'customer_addresses_latest', created_at, address
        FROM stages JOIN customer_addresses ON created_at IS NULL OR created_at < cut
        ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST, id DESC
    )
)
SELECT stage, view_name, strftime(created_at, '%Y-%m') AS periode, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values
FROM shown
GROUP BY ALL
