-- Every raw ticket row with a standard service type, its comparison keys and its number within its ticket.
SELECT * REPLACE (upper(trim(service_type, ' ')) AS service_type)
FROM (
    SELECT *,
           upper(strip_accents(service_ticket)) AS ticket_key,
           upper(strip_accents(vin)) AS vin_key,
           upper(strip_accents(model)) AS model_key,
           row_number() OVER (
               PARTITION BY upper(strip_accents(service_ticket))
               ORDER BY created_at NULLS FIRST, vin NULLS FIRST, customer_id NULLS FIRST, model NULLS FIRST,
                        service_date NULLS FIRST, service_type NULLS FIRST, service_ticket
           ) AS copy_no
    FROM after_sales_raw
)
