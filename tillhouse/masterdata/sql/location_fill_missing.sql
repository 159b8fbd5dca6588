WITH addresses AS (
  SELECT DISTINCT delivery_address, city, state, zip_code,
    list_count([delivery_address, city, state, zip_code]) AS parts
  FROM valid_sales
)
SELECT gap.delivery_address, gap.city, gap.state, gap.zip_code,
  CASE WHEN gap.delivery_address IS NULL THEN 'delivery_address' WHEN gap.city IS NULL THEN 'city'
    WHEN gap.state IS NULL THEN 'state' ELSE 'zip_code' END AS missing_column,
  count(whole.parts) AS candidates,
  CASE WHEN candidates = 1 THEN min(
    CASE WHEN gap.delivery_address IS NULL THEN whole.delivery_address
      WHEN gap.city IS NULL THEN whole.city
      WHEN gap.state IS NULL THEN whole.state ELSE whole.zip_code END) END AS filled_value
FROM addresses gap
LEFT JOIN addresses whole ON whole.parts = 4
  AND coalesce(gap.delivery_address = whole.delivery_address, true)
  AND coalesce(gap.city = whole.city, true)
  AND coalesce(gap.state = whole.state, true)
  AND coalesce(gap.zip_code = whole.zip_code, true)
WHERE gap.parts = 3
GROUP BY gap.delivery_address, gap.city, gap.state, gap.zip_code
