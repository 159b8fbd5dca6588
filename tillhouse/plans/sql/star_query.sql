SELECT year, month, state, category, count(*) AS fact_rows,
  count(DISTINCT transaction_id) AS transactions, sum(quantity)::BIGINT AS items,
  sum(total_amount)::DOUBLE AS revenue, sum(discount)::DOUBLE AS discounts
FROM mart_fact
LEFT JOIN (SELECT DISTINCT * FROM mart_date) USING (date_key)
LEFT JOIN (SELECT DISTINCT * FROM mart_location) USING (location_key)
LEFT JOIN (SELECT DISTINCT * FROM mart_product) USING (product_key)
GROUP BY ALL
