WITH products AS (
  SELECT product_name, price, min(product_id) AS only_product FROM valid_sales
  GROUP BY ALL HAVING count(DISTINCT product_id) = 1
), transactions AS (
  SELECT transaction_date, customer_name, email, min(transaction_id) AS only_transaction
  FROM valid_sales GROUP BY ALL HAVING count(DISTINCT transaction_id) = 1
), mended AS (
  SELECT *, coalesce(transaction_id, only_transaction) AS new_transaction,
    coalesce(product_id, only_product) AS new_product
  FROM sales_raw
    LEFT JOIN products USING (product_name, price)
    LEFT JOIN transactions USING (transaction_date, customer_name, email)
  WHERE transaction_id IS NULL OR product_id IS NULL
)
SELECT filesource, new_transaction AS transaction_id, new_product AS product_id, transaction_date,
  product_name, total_amount::DOUBLE AS total_amount,
  (new_transaction IS DISTINCT FROM mended.transaction_id)::INTEGER
    + (new_product IS DISTINCT FROM mended.product_id)::INTEGER AS restored_ids,
  if(new_transaction || new_product IS NULL, 'rejected', 'recovered') AS status
FROM mended
