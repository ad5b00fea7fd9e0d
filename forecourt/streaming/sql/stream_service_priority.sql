-- uses: service_priority_report
SELECT * FROM service_priority_report
