-- uses: tickets_kept
SELECT DISTINCT *,
       CASE WHEN count_service < 5 THEN 'LOW' WHEN count_service <= 10 THEN 'MED' ELSE 'HIGH' END AS priority
FROM (
    SELECT min(vin) OVER (PARTITION BY vin_key) AS vin, service_date,
           count(*) OVER (PARTITION BY vin_key ORDER BY service_date RANGE INTERVAL 364 DAYS PRECEDING) AS count_service
    FROM tickets_kept
    WHERE vin_key IS NOT NULL AND service_date IS NOT NULL
)
