-- Every record of the landed files: its values as written, and the typed sales columns as `sale`.
WITH objects AS (
  SELECT *, CASE WHEN is_json AND json_valid(line) AND trim(line) LIKE '{%' THEN line END AS object
  FROM landed_lines WHERE is_record
), named AS (
  SELECT *, CASE WHEN is_json THEN json_keys(object) ELSE header END AS names,
    CASE WHEN is_json THEN list_transform(json_keys(object), lambda name:
      CASE WHEN name IN ('price', 'quantity', 'discount', 'total_amount')
        THEN nullif(regexp_extract(object, '"' || name || '"\s*:\s*([^,}\s]*)', 1), 'null')
        ELSE json_extract_string(object, '/' || name) END)
    ELSE list_transform(fields, lambda field: nullif(field, '')) END AS texts
  FROM objects
), written AS (
  SELECT *,
    texts[list_position(names, 'transaction_date')] AS date_text,
    texts[list_position(names, 'price')] AS price_text,
    texts[list_position(names, 'quantity')] AS quantity_text,
    texts[list_position(names, 'discount')] AS discount_text,
    texts[list_position(names, 'total_amount')] AS amount_text
  FROM named
)
SELECT *, file_path AS filesource, {
  transaction_id: texts[list_position(names, 'transaction_id')],
  transaction_date: CASE WHEN date_text SIMILAR TO '\d{4}-\d\d-\d\d.([01]\d|2[0-3]):\d\d:\d\d'
    AND date_text[11] = if(is_json, 'T', ' ') THEN try_cast(date_text AS TIMESTAMP) END,
  customer_name: texts[list_position(names, 'customer_name')],
  email: texts[list_position(names, 'email')],
  delivery_address: texts[list_position(names, 'delivery_address')],
  city: texts[list_position(names, 'city')],
  state: texts[list_position(names, 'state')],
  zip_code: texts[list_position(names, 'zip_code')],
  product_id: texts[list_position(names, 'product_id')],
  product_name: texts[list_position(names, 'product_name')],
  category: texts[list_position(names, 'category')],
  price: CASE WHEN price_text SIMILAR TO '-?\d+(\.\d\d?)?'
    THEN try_cast(price_text AS DECIMAL(18, 2)) END,
  quantity: CASE WHEN quantity_text SIMILAR TO '-?\d+' THEN try_cast(quantity_text AS INTEGER) END,
  discount: CASE WHEN discount_text SIMILAR TO '-?\d+(\.\d\d?)?'
    THEN try_cast(discount_text AS DECIMAL(18, 2)) END,
  total_amount: CASE WHEN amount_text SIMILAR TO '-?\d+(\.\d\d?)?'
    THEN try_cast(amount_text AS DECIMAL(18, 2)) END,
  payment_method: texts[list_position(names, 'payment_method')]
} AS sale
FROM written
