SELECT source_file, ingested_at, count(*) AS row_count,
       count(DISTINCT id) FILTER (newest_before IS NULL) AS new_ids,
       count(*) FILTER (newest_before > created_at) AS late_rows,
       count(*) FILTER (first_sent < ingested_at) AS resent_rows
FROM (
    SELECT *,
           max(created_at) OVER (
               PARTITION BY id ORDER BY ingested_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
           ) AS newest_before,
           min(ingested_at) OVER (PARTITION BY id, customer_id, address, city, province, created_at) AS first_sent
    FROM customer_addresses_raw
)
GROUP BY ALL
