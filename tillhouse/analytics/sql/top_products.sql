WITH products AS (
  SELECT date_trunc('month', transaction_date)::DATE AS sale_month, category, product_id,
    sum(coalesce(total_amount, 0)) AS amount, sum(coalesce(quantity, 0))::BIGINT AS items
  FROM valid_sales WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT sale_month, category,
  (row_number() OVER (peers ORDER BY amount DESC, product_id))::INT AS position,
  product_id, amount::DOUBLE AS revenue, items,
  CASE WHEN sum(amount) OVER peers > 0
    THEN amount::DOUBLE / (sum(amount) OVER peers)::DOUBLE END AS revenue_share
FROM products
WINDOW peers AS (PARTITION BY sale_month, category)
QUALIFY position <= 5
