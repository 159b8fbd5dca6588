SELECT file_path, count(DISTINCT notice_id) AS notice_count,
  count(DISTINCT inserted_timestamp) AS load_count, count(inserted_timestamp) AS record_count,
  CASE WHEN load_count = 0 AND count(*) FILTER (size_bytes = 0) = count(*) THEN 'empty'
    WHEN load_count = 0 THEN 'missed'
    WHEN load_count > 1 THEN 'reloaded'
    WHEN notice_count = 0 THEN 'unannounced'
    WHEN notice_count > 1 THEN 'rewritten' ELSE 'ok' END AS status
FROM (
  SELECT * FROM file_arrivals
  UNION ALL BY NAME SELECT filesource AS file_path, inserted_timestamp FROM sales_raw
)
GROUP BY file_path
