WITH sales AS (
  SELECT customer_name, total_amount, date_trunc('month', transaction_date)::DATE AS sale_month,
    min(sale_month) OVER (PARTITION BY customer_name) AS cohort_month
  FROM valid_sales WHERE customer_name IS NOT NULL AND transaction_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS shown
  FROM sales
)
SELECT cohort_month, date_diff('month', cohort_month, shown)::INT AS months_since,
  count(DISTINCT customer_name) AS cohort_size,
  count(DISTINCT customer_name) FILTER (sale_month = shown) AS active,
  active / cohort_size AS retention,
  coalesce(sum(total_amount) FILTER (sale_month = shown), 0)::DOUBLE AS revenue,
  coalesce(sum(total_amount) FILTER (sale_month <= shown), 0)::DOUBLE / cohort_size
    AS value_per_customer
FROM sales JOIN months ON shown >= cohort_month
GROUP BY cohort_month, shown
