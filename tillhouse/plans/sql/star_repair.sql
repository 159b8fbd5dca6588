WITH locations AS (
  SELECT DISTINCT location_key AS old_key,
    min(location_key) OVER (PARTITION BY delivery_address, city, state, zip_code) AS new_key
  FROM mart_location
), products AS (
  SELECT DISTINCT product_key AS old_key,
    min(product_key) OVER (PARTITION BY product_id, product_name, category, price) AS new_key
  FROM mart_product
), customers AS (
  SELECT DISTINCT customer_key AS old_key, min(customer_key) OVER (
    PARTITION BY customer_name, email, coalesce(locations.new_key, location_key)) AS new_key
  FROM mart_customer LEFT JOIN locations ON location_key = locations.old_key
)
SELECT * FROM (
  SELECT 'mart_location' AS dimension, *,
    (SELECT count(*) FROM mart_fact WHERE location_key = old_key) AS fact_rows FROM locations
  UNION ALL SELECT 'mart_product', *,
    (SELECT count(*) FROM mart_fact WHERE product_key = old_key) FROM products
  UNION ALL SELECT 'mart_customer', *,
    (SELECT count(*) FROM mart_fact WHERE customer_key = old_key) FROM customers
)
WHERE old_key <> new_key
