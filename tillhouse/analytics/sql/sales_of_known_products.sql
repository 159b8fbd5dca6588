SELECT transaction_id, product_id, price::DOUBLE AS price, earlier_price::DOUBLE AS earlier_price
FROM valid_sales
JOIN (SELECT DISTINCT product_id, price AS earlier_price FROM mart_product) USING (product_id)
