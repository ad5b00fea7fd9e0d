-- Customers with their birth date read from any of its three forms, the placeholder included.
SELECT *,
       CASE WHEN contains(typed, '0000') THEN NULL
            WHEN regexp_full_match(typed, '\d{4}-\d\d?-\d\d?') THEN try_strptime(typed, '%Y-%m-%d')
            WHEN regexp_full_match(typed, '\d{4}/\d\d?/\d\d?') THEN try_strptime(typed, '%Y/%m/%d')
            WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(typed, '%d/%m/%Y')
       END::DATE AS born,
       CASE WHEN upper(trim(name, ' ')) LIKE 'PT %' THEN 'CORPORATE' ELSE 'INDIVIDUAL' END AS customer_type
FROM (SELECT *, trim(dob, ' ') AS typed FROM customers_raw)
