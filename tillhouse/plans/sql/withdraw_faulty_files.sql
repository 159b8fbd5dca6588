WITH records AS (
  SELECT *, transaction_id || product_id IS NOT NULL AS is_valid,
    5 * count_if(NOT is_valid) OVER file <= count(*) OVER file AS stays,
    row_number() OVER () AS line
  FROM sales_raw WINDOW file AS (PARTITION BY filesource)
), silver AS (
  SELECT *, [delivery_address, city, state, zip_code] AS address,
    transaction_date::DATE::VARCHAR AS sale_date
  FROM records WHERE is_valid
), members (table_name, member, amount, stays) AS (
  SELECT 'sales_bronze', [line::VARCHAR], total_amount, stays FROM records
  UNION ALL SELECT unnest(['sales_silver', 'fact_sales']), [line::VARCHAR], total_amount, stays
    FROM silver
  UNION ALL SELECT 'daily_sales_gold', [sale_date, category], total_amount, stays FROM silver
  UNION ALL SELECT 'customer_metrics_gold', [customer_name], total_amount, stays FROM silver
  UNION ALL SELECT 'dim_location', address, NULL, stays FROM silver
  UNION ALL SELECT 'dim_customer', [customer_name, email] || address, NULL, stays FROM silver
  UNION ALL SELECT 'dim_product', [product_id, product_name, category, price::VARCHAR], NULL, stays
    FROM silver
  UNION ALL SELECT 'dim_date', [sale_date], NULL, stays FROM silver WHERE sale_date IS NOT NULL
), names (table_name) AS (
  VALUES ('sales_bronze'), ('sales_silver'), ('fact_sales'), ('daily_sales_gold'),
    ('customer_metrics_gold'), ('dim_location'), ('dim_customer'), ('dim_product'), ('dim_date')
)
SELECT table_name, count(DISTINCT member) AS rows_before,
  count(DISTINCT member) FILTER (stays) AS rows_after,
  sum(amount)::DOUBLE AS revenue_before, (sum(amount) FILTER (stays))::DOUBLE AS revenue_after
FROM names LEFT JOIN members USING (table_name)
GROUP BY table_name
