SELECT
  file_name,
  sum(strlen(line) + 1)::BIGINT AS size_bytes,
  count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '') AS data_rows,
  (max(len(string_split(line, ','))) FILTER (line_no = 1))::INTEGER AS column_count
FROM txn_lines
GROUP BY file_name
