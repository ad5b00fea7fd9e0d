-- uses: tickets_kept
SELECT DISTINCT service_type, service_date,
       count(*) OVER (days RANGE CURRENT ROW) AS tickets,
       count(*) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS mean_28_days,
       count(DISTINCT vin_key) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS vehicles_7_days
FROM tickets_kept
WHERE service_date IS NOT NULL
WINDOW days AS (PARTITION BY service_type ORDER BY service_date)
