-- uses: customers_clean, sales_kept, tickets_kept, customer_addresses_latest
SELECT id AS customer_id, customer_name, customer_type, city, province, bought.*, serviced.*
FROM customers_clean
LEFT JOIN customer_addresses_latest home ON home.customer_id = id,
LATERAL (
    SELECT count(*) AS sale_count, coalesce(sum(price_amount), 0)::DECIMAL(30, 0) AS total_spent,
           min(invoice_date) AS first_sale_date, max(invoice_date) AS last_sale_date
    FROM sales_kept sale
    WHERE sale.customer_id = id
) bought,
LATERAL (
    SELECT count(*) AS ticket_count, count(DISTINCT vin_key) AS serviced_vehicles,
           max(service_date) AS last_service_date
    FROM tickets_kept ticket
    WHERE ticket.customer_id = id
) serviced
