-- uses: tickets_kept
-- The lines of the service priority report, before an address is added.
SELECT strftime(service_date, '%Y') AS periode, min(vin) AS vin, customer_id,
       trim(any_value(name), ' ') AS customer_name,
       count(*) AS count_service,
       CASE WHEN count(*) < 5 THEN 'LOW' WHEN count(*) <= 10 THEN 'MED' ELSE 'HIGH' END AS priority
FROM tickets_kept
LEFT JOIN customers_raw ON id = customer_id
GROUP BY periode, vin_key, customer_id
