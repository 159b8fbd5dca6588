WITH names AS (
  SELECT column_name, column_type = 'VARCHAR' AS is_text
  FROM (DESCRIBE SELECT * EXCLUDE (filesource, inserted_timestamp) FROM sales_raw)
), counts AS (
  SELECT column_name, value, count(*) AS holders
  FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY ALL
)
SELECT column_name,
  coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS null_count,
  count(value) AS distinct_count,
  coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count,
  CASE WHEN is_text THEN coalesce(sum(holders) FILTER (value SIMILAR TO ' *'), 0)::BIGINT END
    AS blank_count,
  CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name, is_text
