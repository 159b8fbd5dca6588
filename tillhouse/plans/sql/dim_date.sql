SELECT DISTINCT transaction_date::DATE AS date_key, year(transaction_date)::INT AS year,
  month(transaction_date)::INT AS month, day(transaction_date)::INT AS day
FROM valid_sales WHERE transaction_date IS NOT NULL
