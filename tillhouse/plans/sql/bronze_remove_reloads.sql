SELECT filesource, first_load AS inserted_timestamp,
  count(*) FILTER (loaded = first_load) AS kept_rows,
  count(*) FILTER (loaded > first_load) AS removed_rows,
  coalesce(sum(total_amount) FILTER (loaded > first_load), 0)::DOUBLE AS removed_revenue
FROM (
  SELECT filesource, total_amount, inserted_timestamp AS loaded,
    min(inserted_timestamp) OVER (PARTITION BY filesource) AS first_load
  FROM sales_raw
)
GROUP BY ALL
