-- uses: sales_kept, tickets_kept
SELECT source, strftime(happened, '%Y-%m') AS periode, count(*) AS row_count,
       count(*) FILTER (date_trunc('month', entered) > happened) AS after_month_end,
       list_sort(list(entered - happened))[(count(*) + 1) // 2]::INT AS median_days,
       list_sort(list(entered - happened))[(95 * count(*) + 99) // 100]::INT AS p95_days,
       max(entered - happened)::INT AS max_days
FROM (
    SELECT 'sale' AS source, invoice_date AS happened, created_at::DATE AS entered FROM sales_kept
    UNION ALL SELECT 'ticket', service_date, created_at::DATE FROM tickets_kept
)
WHERE happened IS NOT NULL AND entered IS NOT NULL
GROUP BY 1, 2
