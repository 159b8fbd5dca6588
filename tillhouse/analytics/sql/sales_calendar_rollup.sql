SELECT grain, period_start, grouping(category) = 1 AS all_categories, category,
  count(DISTINCT transaction_id) AS total_transactions,
  count(DISTINCT customer_name) AS unique_customers, sum(quantity)::BIGINT AS total_items_sold,
  sum(total_amount)::DOUBLE AS total_revenue, sum(discount)::DOUBLE AS total_discounts
FROM (
  SELECT *, date_trunc(grain, transaction_date)::DATE AS period_start
  FROM valid_sales, unnest(['month', 'quarter', 'year']) grains(grain)
  WHERE transaction_date IS NOT NULL
)
GROUP BY grain, period_start, ROLLUP (category)
