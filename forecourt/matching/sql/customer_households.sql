-- uses: customers_clean
WITH RECURSIVE traits AS (
    SELECT id, ['person', replace(lower(customer_name), ' ', ''), dob::VARCHAR] AS trait
    FROM customers_clean
    WHERE dob > DATE '1900-01-01' AND trait[2] NOT IN ('', '-')
    UNION
    SELECT customer_id, ['home', replace(lower(address), ' ', ''), replace(lower(city), ' ', '')] AS trait
    FROM customer_addresses
    WHERE customer_id IN (SELECT id FROM customers_raw) AND trait[2] NOT IN ('', '-') AND trait[3] NOT IN ('', '-')
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM traits a JOIN traits b USING (trait)
), reached (id, origin) AS (
    SELECT id, id FROM customers_raw
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS customer_id, min(origin) AS household_id, count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reached
GROUP BY id
