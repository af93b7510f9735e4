-- Units of the full matrix with no capture row.
WITH j AS (
  SELECT category_pos, name AS category, generate_subscripts(jobs, 1) AS idx, unnest(jobs) AS job
  FROM job_taxonomy
),
jobs AS (
  SELECT row_number() OVER (ORDER BY category_pos, idx) - 1 AS job_ordinal, category, job.name AS keyword FROM j
),
c AS (SELECT country, row_number() OVER (ORDER BY sort_pos) - 1 AS cpos FROM country_list),
n AS (SELECT count(*) AS n FROM c),
m AS (
  SELECT CAST(job_ordinal * n + cpos AS BIGINT) AS unit_idx,
         country || '|' || category || '|' || keyword AS unit_id, country, category, keyword
  FROM jobs, c, n
)
SELECT unit_idx, unit_id FROM m
WHERE NOT EXISTS (
  SELECT 1 FROM search_captures s
  WHERE s.country = m.country AND s.category = m.category AND s.keyword = m.keyword
)
