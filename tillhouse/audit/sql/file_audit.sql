SELECT filesource, count(*) AS record_count, count(DISTINCT inserted_timestamp) AS load_count,
  min(inserted_timestamp) AS first_inserted, max(inserted_timestamp) AS last_inserted,
  min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM sales_raw GROUP BY ALL
