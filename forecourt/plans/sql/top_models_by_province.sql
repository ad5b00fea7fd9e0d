-- uses: sales_kept, customer_addresses_latest
SELECT sale_year, province,
       row_number() OVER (PARTITION BY sale_year, province ORDER BY units DESC, total DESC, model)::INT AS place,
       model, units, total
FROM (
    SELECT year(invoice_date)::INT AS sale_year, coalesce(nullif(province, ''), '-') AS province, model_key,
           min(model) AS model, count(*) AS units, coalesce(sum(price_amount), 0)::DECIMAL(30, 0) AS total
    FROM sales_kept
    LEFT JOIN customer_addresses_latest USING (customer_id)
    WHERE model IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY place <= 3
