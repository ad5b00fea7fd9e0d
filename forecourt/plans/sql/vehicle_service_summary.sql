-- uses: vehicle_contacts
SELECT min(vin) AS vin,
       count(*) FILTER (is_sale) AS sale_count,
       count(*) FILTER (NOT is_sale) AS ticket_count,
       min(sold) AS first_sale_date,
       max(seen) FILTER (NOT is_sale) AS last_service_date,
       (min(seen - sold) FILTER (NOT is_sale AND seen >= sold))::INT AS days_to_first_service,
       (max(gap) FILTER (NOT is_sale))::INT AS longest_gap_days
FROM (
    SELECT *, min(seen) FILTER (is_sale) OVER (PARTITION BY vin_key) AS sold,
           nullif(seen - lag(seen) OVER (PARTITION BY vin_key, is_sale ORDER BY seen), 0) AS gap
    FROM vehicle_contacts
)
GROUP BY vin_key
