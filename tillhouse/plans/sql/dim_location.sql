SELECT DISTINCT location_key, delivery_address, city, state, zip_code FROM keyed_sales
