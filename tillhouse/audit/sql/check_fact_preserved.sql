WITH fact AS (
  SELECT transaction_id, count(*) AS lines, sum(total_amount) AS revenue
  FROM valid_sales
  JOIN (
    SELECT DISTINCT customer_name, email, [delivery_address, city, state, zip_code] AS home
    FROM valid_sales WHERE delivery_address || city || state || zip_code IS NOT NULL
  ) USING (customer_name, email)
  JOIN (SELECT DISTINCT product_id, product_name, category, price FROM valid_sales)
    USING (product_id)
  JOIN (SELECT DISTINCT delivery_address, city, state, zip_code FROM valid_sales)
    USING (city, state, zip_code)
  GROUP BY ALL
), silver AS (
  SELECT transaction_id, count(*) AS lines, sum(total_amount) AS revenue
  FROM valid_sales GROUP BY ALL
)
SELECT transaction_id, silver.lines AS silver_rows, coalesce(fact.lines, 0) AS fact_rows,
  coalesce(silver.revenue, 0)::DOUBLE AS silver_revenue,
  coalesce(fact.revenue, 0)::DOUBLE AS fact_revenue,
  CASE WHEN fact_rows = 0 THEN 'lost' WHEN fact_rows < silver_rows THEN 'reduced'
    WHEN fact_rows > silver_rows THEN 'multiplied'
    WHEN fact_revenue <> silver_revenue THEN 'changed' ELSE 'ok' END AS status
FROM silver LEFT JOIN fact USING (transaction_id)
