SELECT DISTINCT product_key, product_id, product_name, category, price::DOUBLE AS price
FROM keyed_sales
