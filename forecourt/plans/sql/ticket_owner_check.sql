-- uses: sales_kept, tickets_kept
SELECT ticket.service_ticket, ticket.customer_id, sale.customer_id AS buyer_id, sale.invoice_date AS sale_date,
       CASE WHEN ticket.vin IS NULL OR ticket.service_date IS NULL THEN 'incomplete'
            WHEN NOT EXISTS (FROM sales_kept ever WHERE ever.vin_key = ticket.vin_key AND ever.invoice_date IS NOT NULL)
                THEN 'never_sold'
            WHEN sale.invoice_date IS NULL THEN 'before_sale'
            WHEN ticket.customer_id IS NULL OR sale.customer_id IS NULL THEN 'unknown'
            WHEN ticket.customer_id = sale.customer_id THEN 'buyer'
            ELSE 'other_customer' END AS verdict
FROM tickets_kept ticket
LEFT JOIN sales_kept sale ON sale.vin_key = ticket.vin_key AND sale.invoice_date <= ticket.service_date
QUALIFY row_number() OVER (
    PARTITION BY ticket.ticket_key
    ORDER BY sale.invoice_date DESC, sale.created_at DESC NULLS LAST, sale.customer_id DESC NULLS LAST
) = 1
