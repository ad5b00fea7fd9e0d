SELECT table_name, strftime(created_at, '%Y-%m') AS periode, count(*) AS row_count, count(DISTINCT id) AS customers,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (
    SELECT 'customers_raw' AS table_name, id, created_at FROM customers_raw
    UNION ALL SELECT 'sales_raw', customer_id, created_at FROM sales_raw
    UNION ALL SELECT 'after_sales_raw', customer_id, created_at FROM after_sales_raw
)
GROUP BY ALL
