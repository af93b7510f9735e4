-- Per file: lines, lines that are not one JSON object, and whether it is skipped.
WITH ok AS (
  SELECT file_name, coalesce(json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{'), false) AS is_obj
  FROM shard_lines
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT is_obj) AS bad_lines,
       count(*) FILTER (WHERE NOT is_obj) > 0 AS bad
FROM ok GROUP BY file_name
