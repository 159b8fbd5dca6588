WITH lines AS (
  SELECT customer_name, transaction_id, coalesce(discount, 0) AS saved,
    coalesce(total_amount, 0) AS paid,
    max(coalesce(discount, 0)) OVER (PARTITION BY customer_name, transaction_id) > 0 AS discounted
  FROM valid_sales
)
SELECT customer_name, count(DISTINCT transaction_id) AS purchases,
  count(DISTINCT transaction_id) FILTER (discounted) AS discounted_purchases,
  discounted_purchases / purchases AS utilization, sum(saved)::DOUBLE AS total_savings,
  sum(if(discounted, paid, 0))::DOUBLE AS discounted_spend,
  sum(if(discounted, 0, paid))::DOUBLE AS full_price_spend,
  CASE WHEN sum(saved + paid) > 0 THEN total_savings / sum(saved + paid)::DOUBLE END AS savings_rate
FROM lines GROUP BY customer_name
