-- uses: address_validity_periods
SELECT year(later.valid_from)::INT AS move_year, earlier.province AS from_province, later.province AS to_province,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM address_validity_periods earlier
JOIN address_validity_periods later USING (id, customer_id)
WHERE later.period_no = earlier.period_no + 1 AND earlier.province <> later.province
  AND '' NOT IN (earlier.province, later.province)
GROUP BY ALL
