-- Jobs in order crossed with the default countries in order.
WITH j AS (
  SELECT category_pos, name AS category, generate_subscripts(jobs, 1) AS idx, unnest(jobs) AS job
  FROM job_taxonomy
),
jobs AS (
  SELECT row_number() OVER (ORDER BY category_pos, idx) - 1 AS job_ordinal, category, job.name AS keyword FROM j
),
c AS (SELECT country, row_number() OVER (ORDER BY default_pos) - 1 AS cpos FROM country_list WHERE default_pos IS NOT NULL),
n AS (SELECT count(*) AS n FROM c)
SELECT CAST(job_ordinal * n + cpos AS BIGINT) AS unit_idx,
       country || '|' || category || '|' || keyword AS unit_id, country, category, keyword
FROM jobs, c, n
