-- The valid records with their date key and their three surrogate keys.
SELECT * EXCLUDE (keys), keys[1] AS location_key, keys[2] AS customer_key, keys[3] AS product_key
FROM (
  SELECT *, transaction_date::DATE AS date_key,
    list_transform(
      [
        ['location_key', delivery_address, city, state, zip_code],
        ['customer_key', customer_name, email, delivery_address, city, state, zip_code],
        ['product_key', product_id, product_name, category, price::VARCHAR]
      ],
      lambda parts: regexp_replace(
        sha256(unhex(array_to_string([coalesce(hex(part), 'FE') FOR part IN parts], 'FF'))),
        '^(.{8}).(.{4})..(.{3})..(.{3}).(.{12}).*', '\1-\2-8\3-8\4-\5')
    ) AS keys
  FROM valid_sales
)
