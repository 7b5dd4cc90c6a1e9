WITH judged AS (
  SELECT file_name,
    row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) = 1 AS first_anywhere,
    row_number() OVER (PARTITION BY line, file_name ORDER BY line_no) = 1 AS first_in_file
  FROM txn_lines
  WHERE line_no > 1 AND trim(line, ' ') <> ''
)
SELECT file_name,
  count(*) AS data_lines,
  count(*) FILTER (first_anywhere) AS new_lines,
  count(*) FILTER (NOT first_in_file) AS repeated_in_file,
  count(*) FILTER (first_in_file AND NOT first_anywhere) AS sent_before
FROM judged
GROUP BY file_name
