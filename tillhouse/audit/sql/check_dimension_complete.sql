WITH counts AS (
  SELECT 'mart_location' AS dimension, count(*) AS row_count,
    count(COLUMNS(* EXCLUDE location_key)) FROM mart_location
  UNION ALL BY NAME SELECT 'mart_customer' AS dimension, count(*) AS row_count,
    count(COLUMNS(* EXCLUDE customer_key)) FROM mart_customer
  UNION ALL BY NAME SELECT 'mart_product' AS dimension, count(*) AS row_count,
    count(COLUMNS(* EXCLUDE product_key)) FROM mart_product
  UNION ALL BY NAME SELECT 'mart_date' AS dimension, count(*) AS row_count,
    count(COLUMNS(* EXCLUDE date_key)) FROM mart_date
)
SELECT dimension, column_name, row_count, row_count - filled AS null_rows,
  100 * filled / nullif(row_count, 0) AS complete_pct
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (dimension, row_count))))
