WITH checked AS (
  SELECT total_amount, concat_ws(',',
    CASE WHEN (transaction_date <= inserted_timestamp) IS NOT TRUE THEN 'not_from_future' END,
    CASE WHEN (quantity > 0) IS NOT TRUE THEN 'positive_quantity' END,
    CASE WHEN transaction_id IS NULL OR product_id IS NULL THEN 'valid_transaction' END
  ) AS failed_rules
  FROM sales_raw
)
SELECT failed_rules, failed_rules = '' AS kept, count(*) AS row_count,
  coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM checked GROUP BY ALL
