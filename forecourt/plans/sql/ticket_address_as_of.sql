-- uses: tickets_kept, address_validity_periods
SELECT service_ticket, ticket.customer_id, service_date, id AS address_id, address, city, province
FROM tickets_kept ticket
LEFT JOIN address_validity_periods held
  ON held.customer_id = ticket.customer_id AND valid_from::DATE <= service_date
 AND coalesce(valid_to::DATE, DATE 'infinity') > service_date
QUALIFY row_number() OVER (PARTITION BY ticket_key ORDER BY valid_from DESC, id DESC) = 1
