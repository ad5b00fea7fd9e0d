-- uses: tickets_numbered
WITH fields AS (
    SELECT ticket_key, service_ticket, copy_no, copies,
           unnest(['vin', 'customer_id', 'model', 'service_date', 'service_type']) AS field,
           unnest([vin, customer_id::VARCHAR, model, service_date::VARCHAR, service_type]) AS shown,
           unnest([vin_key, customer_id::VARCHAR, model_key, service_date::VARCHAR, service_type]) AS compared
    FROM (SELECT *, count(*) OVER (PARTITION BY ticket_key) AS copies FROM tickets_numbered)
)
SELECT kept.service_ticket, field, kept.shown AS kept_value, latest.shown AS latest_value
FROM fields kept
JOIN fields latest USING (ticket_key, field)
WHERE kept.copy_no = 1 AND latest.copy_no = latest.copies AND kept.compared IS DISTINCT FROM latest.compared
