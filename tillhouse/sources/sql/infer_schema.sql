WITH cells AS (
  SELECT unnest(header) AS column_name, unnest(fields) AS value
  FROM landed_lines WHERE is_record AND NOT is_json
), names AS (
  SELECT column_name, count(DISTINCT file_path) AS file_count
  FROM (SELECT file_path, unnest(header) AS column_name FROM landed_lines WHERE line_number = 1)
  GROUP BY ALL
), counts AS (
  SELECT column_name, file_count,
    count(*) FILTER (value <> '') AS value_count,
    count(*) FILTER (value SIMILAR TO '0|-?[1-9][0-9]*') AS integer_values,
    count(*) FILTER (value SIMILAR TO '-?(0|[1-9][0-9]*)\.[0-9]+') AS decimal_values,
    count(try_cast(value AS TIMESTAMP))
      FILTER (value SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AS timestamp_values
  FROM names LEFT JOIN cells USING (column_name)
  GROUP BY ALL
)
SELECT column_name,
  CASE WHEN value_count = 0 THEN 'string'
    WHEN integer_values = value_count THEN 'integer'
    WHEN integer_values + decimal_values = value_count THEN 'double'
    WHEN timestamp_values = value_count THEN 'timestamp'
    ELSE 'string' END AS inferred_type,
  * EXCLUDE (column_name)
FROM counts
