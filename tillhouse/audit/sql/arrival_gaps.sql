WITH hours AS (
  SELECT DISTINCT date_trunc('hour', min(arrived_at)) AS hour FROM file_arrivals GROUP BY file_path
)
SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (ORDER BY hour) AS gap_end,
  date_diff('hour', gap_start, gap_end) AS missing_hours
FROM hours
QUALIFY missing_hours > 0
