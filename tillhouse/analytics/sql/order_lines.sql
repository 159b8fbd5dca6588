SELECT transaction_id AS order_id, product_id AS sku, quantity AS units,
  price::DOUBLE AS unit_price,
  (total_amount::DECIMAL(28, 2) + coalesce(discount, 0))::DOUBLE AS amount_before_discount
FROM valid_sales
