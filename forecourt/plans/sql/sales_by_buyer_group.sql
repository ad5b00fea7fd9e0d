-- uses: sales_kept, customers_clean
SELECT year(invoice_date)::INT AS sale_year,
       CASE WHEN id IS NULL THEN 'NO_CUSTOMER'
            WHEN customer_type = 'CORPORATE' THEN 'CORPORATE'
            WHEN years IS NULL OR years NOT BETWEEN 0 AND 110 THEN 'AGE_UNKNOWN'
            WHEN years < 30 THEN 'UNDER_30'
            WHEN years < 45 THEN '30_TO_44'
            WHEN years < 60 THEN '45_TO_59'
            ELSE '60_PLUS' END AS buyer_group,
       count(*) FILTER (class = 'LOW') AS low_units,
       count(*) FILTER (class = 'MEDIUM') AS medium_units,
       count(*) FILTER (class = 'HIGH') AS high_units,
       count(*) FILTER (class = 'UNCLASSIFIED') AS unclassified_units,
       coalesce(sum(price_amount), 0)::DECIMAL(30, 0) AS total
FROM (
    SELECT *, floor((strftime(invoice_date, '%Y%m%d')::INT - strftime(dob, '%Y%m%d')::INT) / 10000) AS years
    FROM sales_kept
    LEFT JOIN customers_clean ON id = customer_id
)
GROUP BY 1, 2
