SELECT transaction_date::DATE AS sale_date, category,
  count(DISTINCT transaction_id) AS total_transactions,
  count(DISTINCT customer_name) AS unique_customers,
  sum(quantity)::BIGINT AS total_items_sold,
  sum(total_amount)::DOUBLE AS total_revenue,
  sum(discount)::DOUBLE AS total_discounts,
  sum(price)::DOUBLE / count(price) AS average_price,
  sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS average_transaction_value,
  CASE WHEN max(inserted_timestamp) < '2024-10-01' THEN 'kept'
    WHEN min(inserted_timestamp) >= '2024-10-01' THEN 'inserted' ELSE 'updated' END AS action
FROM valid_sales GROUP BY ALL
