WITH links (child_table, key_column) AS (
  VALUES ('mart_fact', 'customer_key'), ('mart_fact', 'product_key'), ('mart_fact', 'location_key'),
    ('mart_fact', 'date_key'), ('mart_customer', 'location_key')
), pointers (child_table, key_column, key, found) AS (
  SELECT 'mart_fact', 'customer_key', customer_key,
    customer_key IN (SELECT customer_key FROM mart_customer) FROM mart_fact
  UNION ALL SELECT 'mart_fact', 'product_key', product_key,
    product_key IN (SELECT product_key FROM mart_product) FROM mart_fact
  UNION ALL SELECT 'mart_fact', 'location_key', location_key,
    location_key IN (SELECT location_key FROM mart_location) FROM mart_fact
  UNION ALL SELECT 'mart_fact', 'date_key', date_key::VARCHAR,
    date_key IN (SELECT date_key FROM mart_date) FROM mart_fact
  UNION ALL SELECT 'mart_customer', 'location_key', location_key,
    location_key IN (SELECT location_key FROM mart_location) FROM mart_customer
)
SELECT child_table, key_column, count(pointers.key_column) AS child_rows,
  child_rows - count(key) AS null_keys,
  count(key) FILTER (NOT found) AS orphan_rows,
  count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM links LEFT JOIN pointers USING (child_table, key_column)
GROUP BY child_table, key_column
