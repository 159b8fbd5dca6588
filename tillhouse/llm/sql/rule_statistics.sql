-- The columns of rule_verdicts that do not depend on the forest.
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS content,
    regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
    list_filter(string_split(content, chr(10)),
      lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
    unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS three_words
  FROM texts
), repeated AS (
  SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT word) AS repeats
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeated)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(repeats, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
