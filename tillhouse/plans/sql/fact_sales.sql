SELECT transaction_id, customer_key, product_key, location_key, date_key, quantity,
  price::DOUBLE AS price, discount::DOUBLE AS discount, total_amount::DOUBLE AS total_amount,
  payment_method, customer_name, email, delivery_address, city, state, zip_code,
  product_id, product_name, category
FROM keyed_sales
