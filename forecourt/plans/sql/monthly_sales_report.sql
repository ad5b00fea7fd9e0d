-- uses: sales_kept
SELECT strftime(invoice_date, '%Y-%m') AS periode, class, min(model) AS model,
       sum(price_amount)::DECIMAL(30, 0) AS total
FROM sales_kept
GROUP BY periode, class, model_key
