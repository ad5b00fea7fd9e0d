-- uses: sales_kept, tickets_kept
WITH vehicles AS (
    SELECT vin_key, min(invoice_date) AS sold, strftime(min(invoice_date), '%Y-%m') AS cohort
    FROM sales_kept
    WHERE vin IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY vin_key
)
SELECT cohort, ((service_date - sold) // 365)::INT AS age_year, cohort_size,
       count(DISTINCT vin_key) AS serviced, count(*) AS tickets, count(DISTINCT vin_key) / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM vehicles)
JOIN tickets_kept USING (vin_key)
WHERE service_date >= sold
GROUP BY 1, 2, 3
