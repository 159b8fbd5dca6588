SELECT customer_name, email, delivery_address, city, state, zip_code, transaction_date AS last_seen,
  count(DISTINCT [delivery_address, city, state, zip_code])
    OVER (PARTITION BY customer_name, email) AS address_count
FROM valid_sales
WHERE customer_name || email || delivery_address || city || state || zip_code IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY customer_name, email
  ORDER BY transaction_date DESC NULLS LAST,
    delivery_address DESC, city DESC, state DESC, zip_code DESC) = 1
