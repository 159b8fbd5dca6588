SELECT * REPLACE (
  price::DOUBLE AS price, discount::DOUBLE AS discount, total_amount::DOUBLE AS total_amount),
  (price::DECIMAL(28, 2) * quantity)::DOUBLE AS list_amount
FROM valid_sales
