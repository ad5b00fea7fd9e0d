-- uses: monthly_sales_report, service_priority_report
SELECT 'monthly_sales' AS report, * FROM monthly_sales_report
UNION ALL BY NAME
SELECT 'service_priority' AS report, * FROM service_priority_report
