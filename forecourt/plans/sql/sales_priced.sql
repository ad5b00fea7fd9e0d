-- Every raw sale with its amount, its price class, its comparison keys and its number among its copies.
SELECT *,
       CASE WHEN price_amount > 400000000 THEN 'HIGH'
            WHEN price_amount >= 250000000 THEN 'MEDIUM'
            WHEN price_amount >= 100000000 THEN 'LOW'
            ELSE 'UNCLASSIFIED' END AS class,
       row_number() OVER (
           PARTITION BY vin_key, customer_id, model_key, invoice_date, upper(strip_accents(price))
           ORDER BY created_at NULLS FIRST, vin, model
       ) AS copy_no
FROM (
    SELECT *,
           upper(strip_accents(vin)) AS vin_key,
           upper(strip_accents(model)) AS model_key,
           CASE WHEN NOT regexp_matches(replace(price, '.', ''), '^[[:space:]]*-\d')
                THEN try_cast('0' || regexp_extract(replace(price, '.', ''), '^[[:space:]]*\+?(\d+)', 1) AS BIGINT)
           END AS price_amount
    FROM sales_raw
)
