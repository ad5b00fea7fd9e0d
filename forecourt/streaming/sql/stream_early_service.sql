-- uses: sales_priced, tickets_numbered
SELECT min(sale.vin) AS vin, invoice_date, count(DISTINCT ticket_key) AS tickets,
       min(service_date) AS first_service_date
FROM sales_priced sale
JOIN tickets_numbered USING (vin_key)
WHERE ticket_key IS NOT NULL AND service_date - invoice_date BETWEEN 0 AND 30
GROUP BY vin_key, invoice_date
