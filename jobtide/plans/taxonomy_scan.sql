-- Categories with their number of jobs and of aliases (null lists count 0).
SELECT category_pos, name, description,
       CAST(coalesce(len(jobs), 0) AS INTEGER) AS n_jobs,
       CAST(coalesce(list_sum(list_transform(jobs, lambda j: coalesce(len(j.alternative_names), 0))), 0) AS INTEGER) AS n_aliases
FROM job_taxonomy
