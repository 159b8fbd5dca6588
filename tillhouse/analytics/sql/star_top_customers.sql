WITH customers AS (
  SELECT state, customer_name, email, sum(coalesce(total_amount, 0)) AS amount,
    count(DISTINCT transaction_id) AS transactions
  FROM mart_fact
  JOIN (SELECT DISTINCT * FROM mart_customer JOIN mart_location USING (location_key))
    USING (customer_key)
  WHERE state IS NOT NULL AND customer_name IS NOT NULL GROUP BY ALL
)
SELECT state, (row_number() OVER (
    PARTITION BY state ORDER BY amount DESC, customer_name, email NULLS FIRST))::INT AS position,
  customer_name, email, amount::DOUBLE AS revenue, transactions
FROM customers
QUALIFY position <= 10
