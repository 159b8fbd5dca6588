WITH RECURSIVE contents AS (
  SELECT DISTINCT transaction_id, product_id FROM valid_sales
), found AS (
  SELECT transaction_id, [product_id] AS items FROM contents
  UNION ALL
  SELECT transaction_id, list_append(items, product_id)
  FROM found JOIN contents USING (transaction_id)
  WHERE product_id > items[-1]
  QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 10
)
SELECT array_to_string(items, ',') AS products, len(items)::INT AS set_size, count(*) AS baskets,
  baskets / (SELECT count(DISTINCT transaction_id) FROM contents) AS support
FROM found WHERE len(items) > 1 GROUP BY items
