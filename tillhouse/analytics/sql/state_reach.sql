SELECT state, count(DISTINCT transaction_id) AS transactions,
  count(DISTINCT customer_name) AS customers
FROM valid_sales GROUP BY ALL
