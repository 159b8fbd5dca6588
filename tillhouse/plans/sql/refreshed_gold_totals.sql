SELECT 'daily_sales_gold' AS table_name,
  count(DISTINCT (transaction_date::DATE, category)) AS row_count,
  sum(total_amount)::DOUBLE AS revenue
FROM valid_sales
UNION ALL
SELECT 'customer_metrics_gold', count(DISTINCT [customer_name]), sum(total_amount)::DOUBLE
FROM valid_sales
