WITH daily AS (
  SELECT transaction_date::DATE AS sale_date, category,
    count(DISTINCT transaction_id) AS total_transactions,
    count(DISTINCT customer_name) AS unique_customers,
    sum(quantity)::BIGINT AS total_items_sold,
    sum(total_amount)::DOUBLE AS total_revenue,
    sum(discount)::DOUBLE AS total_discounts,
    sum(price)::DOUBLE / count(price) AS average_price,
    sum(total_amount)::DOUBLE / count(DISTINCT transaction_id) AS average_transaction_value
  FROM valid_sales GROUP BY ALL
), days AS (
  SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE FROM daily
), missing AS (
  SELECT * FROM days, (SELECT DISTINCT category FROM daily)
  EXCEPT SELECT sale_date, category FROM daily
)
SELECT *, false AS is_filled FROM daily
UNION ALL SELECT *, 0, 0, 0, 0, 0, NULL, NULL, true FROM missing
