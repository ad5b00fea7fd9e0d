WITH offered AS (
    SELECT 'customers_raw' AS table_name, id AS customer_id, * FROM customers_raw
    UNION ALL BY NAME SELECT 'customers_load' AS table_name, id AS customer_id, * FROM customers_load
    UNION ALL BY NAME SELECT 'sales_raw' AS table_name, * FROM sales_raw
    UNION ALL BY NAME SELECT 'after_sales_raw' AS table_name, * FROM after_sales_raw
),
measured AS (
    SELECT *, table_name LIKE 'customers%' AS is_customer,
           CASE WHEN length(name) > 200 THEN 'name'
                WHEN length(dob) > 20 THEN 'dob'
                WHEN length(service_ticket) > 100 THEN 'service_ticket'
                WHEN length(vin) > 50 THEN 'vin'
                WHEN length(model) > 100 THEN 'model'
                WHEN length(price) > 30 THEN 'price'
                WHEN length(service_type) > 20 THEN 'service_type' END AS overlong
    FROM offered
)
SELECT table_name, row_no, customer_id, created_at,
       CASE WHEN is_customer AND id IS NULL THEN 'null_key'
            WHEN overlong IS NOT NULL THEN 'too_long'
            WHEN is_customer AND row_number() OVER (PARTITION BY id, overlong ORDER BY row_no NULLS FIRST) > 1
            THEN 'duplicate_key' END AS reason,
       CASE WHEN reason = 'too_long' THEN overlong ELSE 'id' END AS column_name
FROM measured
QUALIFY reason IS NOT NULL
