WITH members (dimension, surrogate_key, natural_key) AS (
  SELECT 'mart_location', [location_key], [delivery_address, city, state, zip_code]
  FROM mart_location
  UNION ALL SELECT 'mart_customer', [customer_key], [location_key, customer_name, email]
  FROM mart_customer
  UNION ALL SELECT 'mart_product', [product_key],
    [product_id, product_name, category, price::VARCHAR] FROM mart_product
  UNION ALL SELECT 'mart_date', [date_key::VARCHAR], [year, month, day]::VARCHAR[] FROM mart_date
), copies AS (
  SELECT dimension, check_name, count(*) AS copies
  FROM members UNPIVOT (key FOR check_name IN (surrogate_key, natural_key))
  GROUP BY dimension, check_name, key
), checks AS (
  SELECT *
  FROM unnest(['mart_location', 'mart_customer', 'mart_product', 'mart_date']) d(dimension),
    unnest(['surrogate_key', 'natural_key']) c(check_name)
)
SELECT dimension, check_name, count(*) FILTER (copies > 1) AS repeated_values,
  coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM checks LEFT JOIN copies USING (dimension, check_name)
GROUP BY ALL
