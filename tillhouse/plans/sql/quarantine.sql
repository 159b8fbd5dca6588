SELECT * REPLACE (
  price::DOUBLE AS price, discount::DOUBLE AS discount, total_amount::DOUBLE AS total_amount),
  concat_ws(',',
    CASE WHEN product_id IS NULL THEN 'product_id_present' END,
    CASE WHEN transaction_id IS NULL THEN 'transaction_id_present' END) AS failed_rules
FROM sales_raw
WHERE transaction_id IS NULL OR product_id IS NULL
