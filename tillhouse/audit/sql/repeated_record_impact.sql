WITH copies AS (
  SELECT transaction_date::DATE AS sale_date, total_amount,
    CASE WHEN filesource <> first(filesource) OVER record THEN 'other_file'
      WHEN inserted_timestamp <> first(inserted_timestamp) OVER record THEN 'file_reloaded'
      ELSE 'same_load' END AS cause
  FROM valid_sales
  WINDOW record AS (
    PARTITION BY transaction_id, transaction_date, customer_name, email, delivery_address, city,
      state, zip_code, product_id, product_name, category, price, quantity, discount,
      total_amount, payment_method
    ORDER BY inserted_timestamp, filesource)
  QUALIFY row_number() OVER record > 1
)
SELECT sale_date, cause, count(*) AS surplus_rows,
  coalesce(sum(total_amount), 0)::DOUBLE AS surplus_revenue
FROM copies GROUP BY ALL
