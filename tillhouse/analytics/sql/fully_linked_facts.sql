SELECT transaction_id, customer_name, product_name, city, total_amount::DOUBLE AS total_amount
FROM mart_fact
JOIN (SELECT DISTINCT customer_key, customer_name FROM mart_customer) USING (customer_key)
JOIN (SELECT DISTINCT product_key, product_name FROM mart_product) USING (product_key)
JOIN (SELECT DISTINCT location_key, city FROM mart_location) USING (location_key)
