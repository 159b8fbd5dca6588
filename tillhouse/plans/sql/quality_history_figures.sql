-- The columns of quality_history but for the time of each run.
WITH runs (refresh_run, loaded_before) AS (
  VALUES (1, DATE '2024-04-01'), (2, DATE '2024-07-01'), (3, DATE '2024-10-01'), (4, 'infinity')
), counts AS (
  SELECT refresh_run, count(filesource) AS total, count(transaction_id) AS transaction_id_present,
    count(product_id) AS product_id_present,
    count(transaction_id || product_id) AS valid_transaction
  FROM runs LEFT JOIN sales_raw ON inserted_timestamp < loaded_before
  GROUP BY refresh_run
)
SELECT refresh_run, rule_name, total, passed, total - passed AS failed,
  100 * passed / nullif(total, 0) AS pass_pct, 100 * failed / nullif(total, 0) AS fail_pct
FROM counts
  UNPIVOT (passed FOR rule_name IN (transaction_id_present, product_id_present, valid_transaction))
