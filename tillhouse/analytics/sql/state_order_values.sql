SELECT state, sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS order_value
FROM valid_sales GROUP BY ALL
