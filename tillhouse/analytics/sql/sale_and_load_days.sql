SELECT transaction_id, product_id, transaction_date::DATE AS sale_date,
  inserted_timestamp::DATE AS load_date
FROM valid_sales
