-- uses: sales_kept
SELECT grouping(sale_year, class, model_key)::INT AS rolled_up, sale_year, class,
       CASE WHEN grouping(model_key) = 0 THEN min(model) END AS model,
       count(*) AS units,
       sum(price_amount)::DECIMAL(30, 0) AS total,
       count(DISTINCT customer_id) AS buyers
FROM (SELECT *, year(invoice_date)::INT AS sale_year FROM sales_kept)
GROUP BY CUBE (sale_year, class, model_key)
HAVING count(*) > 0
