-- uses: sales_priced
SELECT CASE WHEN typed IS NULL OR typed = '' THEN 'missing'
            WHEN regexp_full_match(typed, '\d+') THEN 'plain'
            WHEN regexp_full_match(typed, '\d{1,3}(\.\d{3})+') THEN 'dotted'
            WHEN regexp_full_match(typed, '(\d+|\d{1,3}(\.\d{3})+)\.\d{1,2}') THEN 'cents'
            WHEN typed LIKE '-%' THEN 'negative'
            WHEN typed LIKE '%,%' THEN 'comma'
            ELSE 'other' END AS shape,
       count(*) AS row_count,
       count(*) FILTER (price_amount IS NULL) AS null_amounts,
       count(*) FILTER (price_amount = 0) AS zero_amounts,
       min(price_amount) AS min_amount,
       max(price_amount) AS max_amount
FROM (SELECT *, trim(price, ' ') AS typed FROM sales_priced)
GROUP BY shape
