WITH sold AS (
  SELECT transaction_date::DATE AS sale_date, transaction_id FROM valid_sales
), days AS (
  SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
  FROM sold
), daily AS (
  SELECT sale_date, count(DISTINCT transaction_id) AS transactions
  FROM days LEFT JOIN sold USING (sale_date) GROUP BY ALL
), compared AS (
  SELECT *, (
    SELECT CASE WHEN count(*) = 5 THEN median(earlier.transactions)::BIGINT END
    FROM daily earlier WHERE daily.sale_date - earlier.sale_date IN (7, 14, 21, 28, 35)) AS usual
  FROM daily
)
SELECT *, CASE WHEN usual IS NULL THEN 'unknown' WHEN transactions < usual / 2 THEN 'low'
  WHEN transactions > usual * 2 THEN 'high' ELSE 'normal' END AS status
FROM compared
