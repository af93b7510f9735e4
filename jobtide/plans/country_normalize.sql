-- Every non-blank entry of a country list with its stored spelling, if any.
WITH e AS (
  SELECT run_id, generate_subscripts(string_split(countries_spec, ','), 1) - 1 AS entry_pos,
         unnest(string_split(countries_spec, ',')) AS name
  FROM run_requests WHERE countries_spec IS NOT NULL
),
s AS (SELECT *, regexp_replace(name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stripped FROM e)
SELECT s.run_id, CAST(s.entry_pos AS INTEGER) AS entry_pos, s.name, c.country, c.country IS NULL AS rejected
FROM s LEFT JOIN country_list c ON lower(c.country) = lower(s.stripped)
WHERE s.stripped <> ''
