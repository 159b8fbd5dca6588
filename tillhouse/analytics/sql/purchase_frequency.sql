WITH visits AS (
  SELECT DISTINCT customer_name, transaction_date::DATE AS sale_date
  FROM valid_sales WHERE customer_name IS NOT NULL AND transaction_date IS NOT NULL
), gaps AS (
  SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_name ORDER BY sale_date) AS gap
  FROM visits
)
SELECT customer_name, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
  median(gap) AS median_gap_days, max(gap)::INT AS longest_gap_days,
  ((SELECT max(sale_date) FROM visits) - max(sale_date))::INT AS days_since_last
FROM gaps GROUP BY customer_name
