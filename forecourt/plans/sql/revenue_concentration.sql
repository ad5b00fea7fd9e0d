-- uses: sales_kept
SELECT customer_id, total,
       row_number() OVER ranking AS place,
       (sum(total) OVER ranking)::DECIMAL(30, 0) AS running_total,
       (sum(total) OVER ranking)::DOUBLE / (sum(total) OVER ())::DOUBLE AS running_share
FROM (
    SELECT customer_id, sum(price_amount)::DECIMAL(30, 0) AS total
    FROM sales_kept
    WHERE customer_id IS NOT NULL AND price_amount > 0
    GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY total DESC, customer_id)
