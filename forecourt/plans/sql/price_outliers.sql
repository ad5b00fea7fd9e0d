-- uses: sales_kept
SELECT vin, customer_id, model, invoice_date, price_amount, median_amount,
       quantile_disc(abs(price_amount - median_amount), 0.5) OVER (PARTITION BY model_key, year(invoice_date))
           AS median_deviation
FROM (
    SELECT *, quantile_disc(price_amount, 0.5) OVER (PARTITION BY model_key, year(invoice_date)) AS median_amount
    FROM sales_kept
    WHERE model IS NOT NULL AND invoice_date IS NOT NULL AND price_amount > 0
)
QUALIFY abs(price_amount - median_amount) > 5 * median_deviation::HUGEINT
    AND 5 * abs(price_amount - median_amount)::HUGEINT > median_amount
