-- One row per job entry, numbered within its category and across categories.
WITH j AS (
  SELECT category_pos, name AS category, generate_subscripts(jobs, 1) AS idx, unnest(jobs) AS job
  FROM job_taxonomy
)
SELECT category_pos, CAST(idx - 1 AS INTEGER) AS job_pos,
       CAST(row_number() OVER (ORDER BY category_pos, idx) - 1 AS BIGINT) AS job_ordinal,
       category, job.name AS keyword
FROM j
