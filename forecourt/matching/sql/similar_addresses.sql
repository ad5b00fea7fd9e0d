WITH pieces AS (
    SELECT id, town, len(grams) AS size, unnest(grams) AS gram
    FROM (
        SELECT id, lower(city) AS town, regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS plain,
               list_distinct(list_transform(range(1, length(plain) - 1), lambda i: substr(plain, i, 3))) AS grams
        FROM customer_addresses
        WHERE city <> ''
    )
)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a
JOIN pieces b USING (town, gram)
WHERE a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING similarity >= 0.8
