SELECT strftime(service_date, '%Y') AS periode, upper(trim(service_type, ' ')) AS service_type, count(*) AS row_count,
       2 AS cleaning_statements, 1 AS report_statements
FROM (SELECT DISTINCT * FROM after_sales_raw)
WHERE service_date IS NOT NULL
GROUP BY 1, 2
