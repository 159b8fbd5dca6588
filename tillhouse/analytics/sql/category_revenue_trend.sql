WITH daily AS (
  SELECT transaction_date::DATE AS sale_date, category, sum(total_amount) AS amount
  FROM valid_sales WHERE transaction_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
  FROM daily
), aged AS (
  SELECT days.sale_date, category, amount, days.sale_date - daily.sale_date AS age FROM days, daily
)
SELECT sale_date, category,
  coalesce(sum(amount) FILTER (age = 0), 0)::DOUBLE AS revenue,
  coalesce(sum(amount) FILTER (age BETWEEN 0 AND 6), 0)::DOUBLE AS revenue_7d,
  coalesce(sum(amount) FILTER (age BETWEEN 7 AND 13), 0)::DOUBLE AS previous_7d,
  coalesce(sum(amount) FILTER (age BETWEEN 0 AND day(sale_date) - 1), 0)::DOUBLE AS month_to_date
FROM aged GROUP BY ALL
