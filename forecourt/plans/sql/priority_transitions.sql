-- uses: tickets_kept
WITH yearly AS (
    SELECT vin_key, year(service_date)::INT AS service_year,
           CASE WHEN count(*) < 5 THEN 'LOW' WHEN count(*) <= 10 THEN 'MED' ELSE 'HIGH' END AS priority
    FROM tickets_kept
    WHERE vin IS NOT NULL AND service_date IS NOT NULL
    GROUP BY 1, 2
), flows AS (
    SELECT coalesce(later.service_year, earlier.service_year + 1) AS to_year,
           coalesce(earlier.priority, 'NONE') AS from_priority,
           coalesce(later.priority, 'NONE') AS to_priority,
           count(*) AS vehicles
    FROM yearly earlier
    FULL JOIN yearly later ON later.vin_key = earlier.vin_key AND later.service_year = earlier.service_year + 1
    GROUP BY ALL
)
SELECT *, vehicles / sum(vehicles) OVER (PARTITION BY to_year, from_priority) AS share
FROM flows
WHERE to_year > (SELECT min(service_year) FROM yearly) AND to_year <= (SELECT max(service_year) FROM yearly)
