WITH spend AS (
  SELECT customer_name, category, sum(coalesce(total_amount, 0)) AS amount,
    count(DISTINCT transaction_id) AS purchases
  FROM valid_sales WHERE customer_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT customer_name, category, amount::DOUBLE AS spent, purchases,
  CASE WHEN sum(amount) OVER own > 0
    THEN amount::DOUBLE / (sum(amount) OVER own)::DOUBLE END AS spend_share,
  (row_number() OVER (own ORDER BY amount DESC, category))::INT AS preference
FROM spend
WINDOW own AS (PARTITION BY customer_name)
