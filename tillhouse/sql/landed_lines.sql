-- Every line of the landed CSV and JSON files, with its CSV fields and its file's header.
WITH lines AS (
  SELECT file_path, landed_at, file_path LIKE '%.json' AS is_json,
    unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM landing_files)
  WHERE content <> '' AND (file_path LIKE '%.csv' OR file_path LIKE '%.json')
), split AS (
  SELECT *,
    CASE WHEN is_json THEN NULL WHEN line = '' THEN [] ELSE list_transform(
      regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)
    END AS fields
  FROM lines
)
SELECT split.*, top.fields AS header,
  split.line <> '' AND (split.is_json OR split.line_number > 1) AS is_record
FROM split JOIN split top ON top.file_path = split.file_path AND top.line_number = 1
