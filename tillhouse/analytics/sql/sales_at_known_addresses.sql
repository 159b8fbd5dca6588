SELECT transaction_id, product_id, location_key
FROM valid_sales
JOIN (SELECT DISTINCT * FROM mart_location) USING (delivery_address, city, state, zip_code)
