WITH counts (rule_name, total, passed) AS (
  SELECT 'transaction_id_present', count(*), count(transaction_id) FROM sales_raw
  UNION ALL SELECT 'product_id_present', count(*), count(product_id) FROM sales_raw
  UNION ALL SELECT 'valid_transaction', count(*), count(transaction_id || product_id) FROM sales_raw
)
SELECT *, total - passed AS failed,
  100 * passed / nullif(total, 0) AS pass_pct, 100 * failed / nullif(total, 0) AS fail_pct
FROM counts
