-- uses: customers_typed
SELECT customer_type,
       CASE WHEN typed IS NULL OR typed = '' THEN 'missing'
            WHEN born = DATE '1900-01-01' THEN 'placeholder'
            WHEN born IS NULL THEN 'unreadable'
            WHEN born > created_at::DATE THEN 'after_registration'
            WHEN regexp_matches(typed, '/\d{4}$') AND day(born) <= 12 AND day(born) <> month(born) THEN 'ambiguous'
            ELSE 'ok' END AS verdict,
       count(*) AS customers
FROM customers_typed
GROUP BY ALL
