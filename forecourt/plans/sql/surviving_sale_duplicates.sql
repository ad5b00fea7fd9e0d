-- uses: sales_kept
SELECT min(vin) AS vin, customer_id, invoice_date, count(*) AS copies,
       count(DISTINCT price_amount) AS distinct_amounts,
       coalesce(sum(price_amount) - max(price_amount), 0)::DECIMAL(30, 0) AS excess_amount
FROM sales_kept
WHERE vin_key IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY vin_key, customer_id, invoice_date
HAVING copies > 1
