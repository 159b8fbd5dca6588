SELECT filesource, arrived_at, inserted_at,
  (epoch_us(inserted_at) - epoch_us(arrived_at)) / 1e6 AS latency_seconds,
  latency_seconds < 900 AS within_limit
FROM (SELECT filesource, min(inserted_timestamp) AS inserted_at FROM sales_raw GROUP BY ALL)
LEFT JOIN (SELECT file_path, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY ALL)
  ON file_path = filesource
