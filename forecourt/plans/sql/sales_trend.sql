-- uses: sales_kept
WITH sold AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS first_day
    FROM sales_kept
    WHERE model IS NOT NULL AND invoice_date IS NOT NULL
), calendar AS (
    SELECT model_key, min(model) AS shown,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day
    FROM sold
    GROUP BY model_key
), series AS (
    SELECT shown, first_day, count(invoice_date) AS units, coalesce(sum(price_amount), 0)::DECIMAL(30, 0) AS total
    FROM calendar
    LEFT JOIN sold USING (model_key, first_day)
    GROUP BY ALL
)
SELECT shown AS model, strftime(first_day, '%Y-%m') AS periode, units, total,
       (sum(total) OVER (PARTITION BY shown, year(first_day) ORDER BY first_day))::DECIMAL(30, 0) AS year_to_date,
       (total - lag(total) OVER months)::DECIMAL(30, 0) AS month_change,
       (total - lag(total, 12) OVER months)::DOUBLE / nullif(lag(total, 12) OVER months, 0)::DOUBLE AS year_growth
FROM series
WINDOW months AS (PARTITION BY shown ORDER BY first_day)
