SELECT transaction_id, count(*) AS row_count,
  count(DISTINCT [transaction_date]) AS date_values,
  count(DISTINCT [customer_name, email]) AS customer_values,
  count(DISTINCT [delivery_address, city, state, zip_code]) AS address_values,
  count(DISTINCT [payment_method]) AS payment_values
FROM valid_sales
GROUP BY transaction_id
HAVING greatest(date_values, customer_values, address_values, payment_values) > 1
