-- Ordered countries per request: explicit list, else full list, else defaults.
WITH e AS (
  SELECT run_id, generate_subscripts(string_split(countries_spec, ','), 1) AS entry_pos,
         unnest(string_split(countries_spec, ',')) AS name
  FROM run_requests WHERE countries_spec IS NOT NULL AND countries_spec <> ''
),
s AS (SELECT *, regexp_replace(name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stripped FROM e),
m AS (
  SELECT s.run_id, s.entry_pos, c.country
  FROM s LEFT JOIN country_list c ON lower(c.country) = lower(s.stripped)
  WHERE s.stripped <> ''
),
explicit AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY entry_pos) - 1 AS INTEGER) AS country_pos, country
  FROM m WHERE run_id NOT IN (SELECT run_id FROM m WHERE country IS NULL)
),
implicit AS (
  SELECT r.run_id, CAST(row_number() OVER (PARTITION BY r.run_id ORDER BY
           CASE WHEN r.full_countries THEN c.sort_pos ELSE c.default_pos END) - 1 AS INTEGER) AS country_pos,
         c.country
  FROM run_requests r JOIN country_list c ON r.full_countries OR c.default_pos IS NOT NULL
  WHERE r.countries_spec IS NULL OR r.countries_spec = ''
)
SELECT * FROM explicit UNION ALL SELECT * FROM implicit
