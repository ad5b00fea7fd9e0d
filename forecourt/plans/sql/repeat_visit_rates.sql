-- uses: tickets_kept
SELECT min(model) AS model, service_type, count(*) AS tickets, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat) / count(*) AS repeat_rate
FROM (
    SELECT *, EXISTS (
        FROM tickets_kept earlier
        WHERE earlier.vin_key = ticket.vin_key AND earlier.service_type = ticket.service_type
          AND ticket.service_date - earlier.service_date BETWEEN 1 AND 30
    ) AS is_repeat
    FROM tickets_kept ticket
    WHERE vin IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL
)
GROUP BY model_key, service_type
