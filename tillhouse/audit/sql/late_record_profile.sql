SELECT *, sum(row_count) OVER (ORDER BY days_late) / sum(row_count) OVER () AS loaded_share
FROM (
  SELECT (inserted_timestamp::DATE - transaction_date::DATE)::INT AS days_late,
    count(*) AS row_count, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
  FROM valid_sales WHERE transaction_date IS NOT NULL GROUP BY ALL
)
