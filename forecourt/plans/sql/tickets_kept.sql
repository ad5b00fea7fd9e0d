-- uses: tickets_numbered
SELECT * FROM tickets_numbered WHERE copy_no = 1
