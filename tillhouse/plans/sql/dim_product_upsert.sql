WITH sold AS (
  SELECT {product_id: product_id, product_name: product_name, category: category, price: price}
    AS version, product_key AS new_key, max(transaction_date) AS last_sold_at
  FROM keyed_sales GROUP BY ALL
), stored AS (
  SELECT DISTINCT product_key AS stored_key,
    {product_id: product_id, product_name: product_name, category: category, price: price}
      AS version
  FROM mart_product
)
SELECT coalesce(stored_key, new_key) AS product_key, stored_key, version.product_id,
  version.product_name, version.category, version.price::DOUBLE AS price, last_sold_at
FROM (
  SELECT stored_key, new_key, last_sold_at, coalesce(stored.version, sold.version) AS version
  FROM stored FULL JOIN sold ON stored.version IS NOT DISTINCT FROM sold.version
)
