WITH contents AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
  FROM (SELECT DISTINCT transaction_id, product_id FROM valid_sales)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
  baskets / a.holders AS confidence_a, baskets / b.holders AS confidence_b,
  confidence_a / (b.holders / (SELECT count(DISTINCT transaction_id) FROM contents)) AS lift
FROM contents a JOIN contents b USING (transaction_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING baskets >= 5
