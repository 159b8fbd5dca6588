-- DuckDB measures edit distance in bytes, so each pair's characters are first renamed to ASCII.
WITH names AS (
  SELECT DISTINCT delivery_address, city, state, zip_code, customer_name AS name,
    regexp_extract_all(lower(trim(customer_name, ' ')), '(?s).') AS letters
  FROM valid_sales
), pairs AS (
  SELECT delivery_address, city, state, zip_code, a.name AS name_a, b.name AS name_b,
    a.letters AS letters_a, b.letters AS letters_b,
    list_distinct(a.letters || b.letters) AS alphabet
  FROM names a JOIN names b USING (delivery_address, city, state, zip_code)
  WHERE a.name < b.name
)
SELECT delivery_address, city, state, zip_code, name_a, name_b, levenshtein(
  coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_a], ''), ''),
  coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_b], ''), '')
)::INT AS distance
FROM pairs
WHERE distance <= 2
