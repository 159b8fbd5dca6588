WITH locations AS (
  SELECT [delivery_address, city, state, zip_code] AS address, min(location_key) AS location_key
  FROM mart_location GROUP BY ALL
), customers AS (
  SELECT [customer_name, email, delivery_address, city, state, zip_code] AS person,
    min(customer_key) AS customer_key
  FROM mart_customer JOIN mart_location USING (location_key) GROUP BY ALL
), products AS (
  SELECT [product_id, product_name, category, price::VARCHAR] AS version,
    min(product_key) AS product_key
  FROM mart_product GROUP BY ALL
)
SELECT transaction_id, product_id, transaction_date::DATE AS date_key,
  total_amount::DOUBLE AS total_amount, location_key, customer_key, product_key,
  if(location_key || customer_key || product_key IS NULL, 'held', 'appended') AS status
FROM valid_sales
LEFT JOIN locations ON address IS NOT DISTINCT FROM [delivery_address, city, state, zip_code]
LEFT JOIN customers
  ON person IS NOT DISTINCT FROM [customer_name, email, delivery_address, city, state, zip_code]
LEFT JOIN products
  ON version IS NOT DISTINCT FROM [product_id, product_name, category, price::VARCHAR]
