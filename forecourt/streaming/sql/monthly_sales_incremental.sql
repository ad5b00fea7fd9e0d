-- uses: sales_kept
SELECT strftime(invoice_date, '%Y-%m') AS periode, class, min(model) AS model,
       sum(price_amount)::DECIMAL(30, 0) AS total,
       (sum(price_amount) FILTER (was_known))::DECIMAL(30, 0) AS previous_total,
       CASE WHEN NOT bool_or(was_known) THEN 'new'
            WHEN total IS NOT DISTINCT FROM previous_total THEN 'same'
            ELSE 'restated' END AS status
FROM (SELECT *, coalesce(created_at < '2025-07-01', true) AS was_known FROM sales_kept)
GROUP BY periode, class, model_key
