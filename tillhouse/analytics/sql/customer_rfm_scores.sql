WITH customers AS (
  SELECT customer_name,
    (max(max(transaction_date::DATE)) OVER () - max(transaction_date::DATE))::INT AS recency_days,
    count(DISTINCT transaction_id) AS purchases, sum(coalesce(total_amount, 0)) AS amount,
    count(*) OVER () AS everyone
  FROM valid_sales WHERE customer_name IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY customer_name
)
SELECT customer_name, recency_days, purchases, amount::DOUBLE AS spent,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // everyone)::INT AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // everyone)::INT AS monetary_score
FROM customers
