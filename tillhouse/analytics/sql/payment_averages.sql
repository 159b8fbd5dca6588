SELECT payment_method, sum(price)::DOUBLE / count(price) AS average_price,
  sum(total_amount)::DOUBLE / count(total_amount) AS average_amount
FROM valid_sales GROUP BY ALL
