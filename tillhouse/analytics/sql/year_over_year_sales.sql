WITH monthly AS (
  SELECT date_trunc('month', date_key)::DATE AS sale_month, category,
    sum(coalesce(total_amount, 0)) AS revenue
  FROM (
    SELECT date_key, category, total_amount
    FROM mart_fact LEFT JOIN (SELECT DISTINCT * FROM mart_product) USING (product_key)
    UNION ALL SELECT transaction_date::DATE, category, total_amount FROM valid_sales
  )
  WHERE date_key IS NOT NULL GROUP BY ALL
)
SELECT this.sale_month, this.category, this.revenue::DOUBLE AS revenue,
  earlier.revenue::DOUBLE AS prior_revenue,
  CASE WHEN earlier.revenue > 0
    THEN (this.revenue - earlier.revenue)::DOUBLE / earlier.revenue::DOUBLE END AS growth
FROM monthly this
LEFT JOIN monthly earlier ON earlier.sale_month = this.sale_month - INTERVAL 12 MONTH
  AND earlier.category IS NOT DISTINCT FROM this.category
