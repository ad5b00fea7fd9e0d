-- uses: sales_kept, tickets_kept
-- Every sale and ticket that names a vehicle.
SELECT vin, vin_key, customer_id, invoice_date AS seen, true AS is_sale FROM sales_kept WHERE vin IS NOT NULL
UNION ALL
SELECT vin, vin_key, customer_id, service_date, false FROM tickets_kept WHERE vin IS NOT NULL
