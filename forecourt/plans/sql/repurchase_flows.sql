-- uses: sales_kept
WITH bought AS (
    SELECT customer_id, invoice_date, min(model) OVER (PARTITION BY model_key) AS to_model
    FROM sales_kept
    WHERE customer_id IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL
), steps AS (
    SELECT *, lag(to_model) OVER own AS from_model, invoice_date - lag(invoice_date) OVER own AS waited
    FROM bought
    WINDOW own AS (PARTITION BY customer_id ORDER BY invoice_date, to_model)
)
SELECT from_model, to_model, count(*) AS repurchases, count(DISTINCT customer_id) AS customers, avg(waited) AS mean_days
FROM steps
WHERE waited > 0
GROUP BY ALL
