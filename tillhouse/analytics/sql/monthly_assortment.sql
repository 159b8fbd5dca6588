SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS sale_month, product_id
FROM valid_sales
