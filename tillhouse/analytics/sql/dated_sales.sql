SELECT * REPLACE (
  price::DOUBLE AS price, discount::DOUBLE AS discount, total_amount::DOUBLE AS total_amount)
FROM valid_sales WHERE transaction_date IS NOT NULL
