WITH cells AS (
    SELECT 'customers_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_raw) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'after_sales_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM after_sales_raw) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'customers_raw' AS table_name, * FROM (DESCRIBE customers_raw)
    UNION ALL SELECT 'sales_raw', * FROM (DESCRIBE sales_raw)
    UNION ALL SELECT 'after_sales_raw', * FROM (DESCRIBE after_sales_raw)
)
SELECT table_name, column_name,
       count(frequency) AS row_count,
       count(frequency) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       coalesce(max(frequency), 0) AS top_count,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM declared
LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
