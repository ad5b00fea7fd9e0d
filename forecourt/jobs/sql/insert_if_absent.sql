SELECT * FROM customers_raw
UNION ALL BY NAME
(
    SELECT DISTINCT ON (id) * EXCLUDE (row_no)
    FROM customers_load ANTI JOIN customers_raw USING (id)
    WHERE id IS NOT NULL
    ORDER BY row_no
)
