-- uses: sales_kept, tickets_kept
SELECT customer_id,
       count(*) FILTER (source = 'sale') AS sale_count,
       count(*) FILTER (source = 'ticket') AS ticket_count,
       count(*) FILTER (source = 'address') AS address_count,
       EXISTS (FROM customers_load WHERE id = customer_id) AS in_load
FROM (
    SELECT customer_id, 'sale' AS source FROM sales_kept
    UNION ALL SELECT customer_id, 'ticket' FROM tickets_kept
    UNION ALL SELECT customer_id, 'address' FROM customer_addresses
)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers_raw)
GROUP BY customer_id
