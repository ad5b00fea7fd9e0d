-- uses: monthly_sales_report
SELECT * FROM monthly_sales_report
