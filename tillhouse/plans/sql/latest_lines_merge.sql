SELECT transaction_id, product_id, quantity, total_amount::DOUBLE AS total_amount, filesource,
  inserted_timestamp,
  min(inserted_timestamp) OVER (PARTITION BY transaction_id, product_id) AS first_inserted
FROM valid_sales
QUALIFY row_number() OVER (
  PARTITION BY transaction_id, product_id
  ORDER BY inserted_timestamp DESC, filesource DESC,
    total_amount DESC NULLS LAST, quantity DESC NULLS LAST) = 1
