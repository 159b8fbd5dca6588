-- The loaded records that name a transaction and a product.
SELECT * FROM sales_raw WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
