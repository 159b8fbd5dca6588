SELECT transaction_id, product_id, year(transaction_date)::INT AS year,
  month(transaction_date)::INT AS month, day(transaction_date)::INT AS day
FROM valid_sales
