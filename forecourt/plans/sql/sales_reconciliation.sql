-- uses: sales_priced
SELECT strftime(invoice_date, '%Y-%m') AS periode,
       count(*) AS raw_rows,
       coalesce(sum(price_amount), 0)::DECIMAL(30, 0) AS raw_total,
       count(*) FILTER (copy_no = 1) AS clean_rows,
       coalesce(sum(price_amount) FILTER (copy_no = 1), 0)::DECIMAL(30, 0) AS clean_total,
       raw_rows - clean_rows AS removed_rows,
       (raw_total - clean_total)::DECIMAL(30, 0) AS removed_total,
       count(*) FILTER (copy_no = 1 AND coalesce(price_amount, 0) = 0) AS unpriced_rows
FROM sales_priced
GROUP BY periode
