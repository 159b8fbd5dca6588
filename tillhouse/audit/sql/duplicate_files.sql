WITH files AS (
  SELECT filesource, min(inserted_timestamp) AS loaded,
    list_sort(list(DISTINCT row(*COLUMNS(* EXCLUDE (filesource, inserted_timestamp))))) AS content
  FROM sales_raw GROUP BY filesource
)
SELECT filesource,
  first(filesource) OVER (PARTITION BY content ORDER BY loaded, filesource) AS original_file,
  len(content) AS distinct_records
FROM files
QUALIFY filesource <> original_file
