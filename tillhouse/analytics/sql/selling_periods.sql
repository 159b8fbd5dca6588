SELECT product_id, min(transaction_date) AS first_sold, max(transaction_date) AS last_sold
FROM valid_sales GROUP BY ALL
