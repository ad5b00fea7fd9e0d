-- uses: sales_priced
SELECT * FROM sales_priced WHERE copy_no = 1
