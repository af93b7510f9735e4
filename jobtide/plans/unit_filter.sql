-- Units of each filter request's matrix that pass both include lists.
WITH j AS (
  SELECT category_pos, name AS category, generate_subscripts(jobs, 1) AS idx, unnest(jobs) AS job
  FROM job_taxonomy
),
jobs AS (
  SELECT row_number() OVER (ORDER BY category_pos, idx) - 1 AS job_ordinal, category, job.name AS keyword FROM j
),
req AS (
  SELECT run_id, full_countries,
    CASE WHEN countries_spec IS NULL OR countries_spec = '' THEN NULL ELSE
      list_filter(list_transform(string_split(countries_spec, ','),
        lambda x: lower(regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda x: x <> '') END AS cs,
    CASE WHEN categories_spec IS NULL OR categories_spec = '' THEN NULL ELSE
      list_filter(list_transform(string_split(categories_spec, ','),
        lambda x: lower(regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda x: x <> '') END AS gs
  FROM run_requests WHERE device IS NULL AND device_count IS NULL
),
c AS (
  SELECT country, false AS full_countries, row_number() OVER (ORDER BY default_pos) - 1 AS cpos
  FROM country_list WHERE default_pos IS NOT NULL
  UNION ALL
  SELECT country, true, row_number() OVER (ORDER BY sort_pos) - 1 FROM country_list
),
n AS (SELECT full_countries, count(*) AS n FROM c GROUP BY 1),
m AS (
  SELECT c.full_countries, CAST(job_ordinal * n.n + cpos AS BIGINT) AS unit_idx, country, category, keyword
  FROM jobs, c JOIN n USING (full_countries)
)
SELECT r.run_id, m.unit_idx, m.country, m.category, m.keyword
FROM req r JOIN m ON m.full_countries = r.full_countries
WHERE (r.cs IS NULL OR list_contains(r.cs, lower(m.country)))
  AND (r.gs IS NULL OR list_contains(r.gs, lower(m.category)))
