WITH locations AS (
  SELECT DISTINCT location_key, delivery_address, city, state, zip_code FROM keyed_sales
), products AS (
  SELECT DISTINCT product_key, product_id, price FROM keyed_sales
), customers AS (
  SELECT DISTINCT customer_key, customer_name, email, delivery_address
  FROM keyed_sales WHERE delivery_address || city || state || zip_code IS NOT NULL
)
SELECT transaction_id, customers.customer_key, products.product_key, locations.location_key,
  date_key, quantity, sale.price::DOUBLE AS price, discount::DOUBLE AS discount,
  total_amount::DOUBLE AS total_amount, payment_method,
  customers.delivery_address AS customer_address, locations.delivery_address AS location_address,
  products.price::DOUBLE AS product_price
FROM keyed_sales sale
JOIN customers USING (customer_name, email)
JOIN products USING (product_id)
JOIN locations USING (city, state, zip_code)
