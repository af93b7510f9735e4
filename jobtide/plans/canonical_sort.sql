-- Merged listings ranked in canonical order.
WITH ok AS (
  SELECT file_name, line_no, line,
         coalesce(json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{'), false) AS is_obj
  FROM shard_lines
),
bad AS (SELECT file_name FROM ok GROUP BY file_name HAVING bool_or(NOT is_obj)),
files AS (SELECT DISTINCT file_name FROM shard_lines),
ranks AS (
  SELECT file_name,
         CAST(CASE WHEN file_name = 'jobs.jsonl' THEN 0
              ELSE row_number() OVER (PARTITION BY file_name = 'jobs.jsonl' ORDER BY file_name) END AS INTEGER) AS source_rank
  FROM files
),
scan AS (
  SELECT r.source_rank, o.file_name, o.line_no,
         json_extract_string(o.line, '$.country') AS country,
         json_extract_string(o.line, '$.category') AS category,
         json_extract_string(o.line, '$.keyword') AS keyword,
         json_extract_string(o.line, '$.job_title') AS job_title,
         json_extract_string(o.line, '$.company_name') AS company_name,
         json_extract_string(o.line, '$.location') AS location,
         CASE WHEN json_type(o.line, '$.salary') = 'OBJECT' THEN {
           'min_amount': CAST(json_extract(o.line, '$.salary.min_amount') AS BIGINT),
           'max_amount': CAST(json_extract(o.line, '$.salary.max_amount') AS BIGINT),
           'currency': json_extract_string(o.line, '$.salary.currency')} END AS salary,
         json_extract_string(o.line, '$.job_url') AS job_url,
         json_extract_string(o.line, '$.posted_date') AS posted_date,
         json_extract_string(o.line, '$.description') AS description
  FROM (SELECT * FROM ok WHERE file_name NOT IN (SELECT file_name FROM bad)) o
  JOIN ranks r USING (file_name)
), firsts AS (
  SELECT * FROM scan
  QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY source_rank, line_no) = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY country ASC NULLS FIRST, category ASC NULLS FIRST,
      keyword ASC NULLS FIRST, job_title ASC NULLS FIRST, job_url ASC NULLS FIRST) AS BIGINT) AS rank
  FROM firsts
)
SELECT rank, job_url, country, category, keyword, job_title FROM ranked
