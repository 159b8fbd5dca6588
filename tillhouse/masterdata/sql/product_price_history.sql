WITH observations AS (
  SELECT product_id, transaction_date AS valid_from, max(price) AS price
  FROM valid_sales WHERE transaction_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
  FROM observations QUALIFY price IS DISTINCT FROM previous_price
)
SELECT product_id, (row_number() OVER in_order)::INT AS version, price::DOUBLE AS price,
  previous_price::DOUBLE AS previous_price, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from)
