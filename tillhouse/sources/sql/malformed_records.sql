WITH checked AS (
  SELECT *, concat_ws(',',
    CASE WHEN discount_text IS NOT NULL AND sale.discount IS NULL THEN 'discount' END,
    CASE WHEN price_text IS NOT NULL AND sale.price IS NULL THEN 'price' END,
    CASE WHEN quantity_text IS NOT NULL AND sale.quantity IS NULL THEN 'quantity' END,
    CASE WHEN amount_text IS NOT NULL AND sale.total_amount IS NULL THEN 'total_amount' END,
    CASE WHEN date_text IS NOT NULL AND sale.transaction_date IS NULL THEN 'transaction_date' END
  ) AS ill_typed
  FROM landed_records
)
SELECT file_path, line_number,
  CASE WHEN is_json AND object IS NULL THEN 'broken_json'
    WHEN len(fields) < len(header) THEN 'too_few_fields'
    WHEN len(fields) > len(header) THEN 'too_many_fields'
    WHEN ill_typed <> '' THEN 'ill_typed' END AS reason,
  CASE WHEN reason = 'ill_typed' THEN ill_typed END AS bad_columns,
  line AS raw_line
FROM checked
WHERE reason IS NOT NULL
