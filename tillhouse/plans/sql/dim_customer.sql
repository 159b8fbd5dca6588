SELECT DISTINCT customer_key, location_key, customer_name, email,
  delivery_address, city, state, zip_code
FROM keyed_sales
WHERE delivery_address || city || state || zip_code IS NOT NULL
