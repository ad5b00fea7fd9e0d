-- uses: tickets_numbered
WITH visits AS (
    SELECT *, count(*) OVER (
        PARTITION BY vin_key ORDER BY service_date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) = 0 AS opens
    FROM tickets_numbered
    WHERE ticket_key IS NOT NULL AND vin_key IS NOT NULL AND service_date IS NOT NULL
)
SELECT min(vin) AS vin, first_date, max(service_date) AS last_date, count(DISTINCT service_date) AS visit_days,
       count(DISTINCT ticket_key) AS tickets
FROM (
    SELECT *, max(service_date) FILTER (opens) OVER (PARTITION BY vin_key ORDER BY service_date) AS first_date
    FROM visits
)
GROUP BY vin_key, first_date
HAVING visit_days > 1
