WITH headers AS (
  SELECT file_path, header,
    ['transaction_id', 'transaction_date', 'customer_name', 'email', 'delivery_address', 'city',
     'state', 'zip_code', 'product_id', 'product_name', 'category', 'price', 'quantity',
     'discount', 'total_amount', 'payment_method'] AS expected
  FROM landed_lines WHERE line_number = 1 AND NOT is_json
), compared AS (
  SELECT file_path,
    [name FOR name IN expected IF NOT list_contains(header, name)] AS missing,
    [name FOR name IN header IF NOT list_contains(expected, name)] AS added,
    [list_position(expected, name) FOR name IN header IF list_contains(expected, name)] AS places
  FROM headers WHERE header <> expected
)
SELECT file_path,
  coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
  coalesce(array_to_string(list_sort(list_distinct(added)), ','), '') AS added_columns,
  places <> list_sort(list_distinct(places)) AS reordered
FROM compared
