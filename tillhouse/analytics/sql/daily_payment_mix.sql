SELECT transaction_date::DATE AS sale_date, payment_method, count(*) AS row_count
FROM valid_sales GROUP BY ALL
