WITH visits AS (
  SELECT DISTINCT customer_name, transaction_date::DATE AS sale_date,
    min(transaction_date::DATE) OVER (PARTITION BY customer_name) AS first_date
  FROM valid_sales WHERE customer_name IS NOT NULL AND transaction_date IS NOT NULL
), days AS (
  SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
  FROM visits
)
SELECT days.sale_date,
  count(*) FILTER (visits.sale_date = days.sale_date) AS active,
  count(*) FILTER (first_date = days.sale_date) AS new_customers,
  active - new_customers AS returning_customers,
  count(DISTINCT customer_name) AS active_30d
FROM days LEFT JOIN visits ON visits.sale_date BETWEEN days.sale_date - 29 AND days.sale_date
GROUP BY days.sale_date
