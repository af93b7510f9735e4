-- Display key of every captured unit.
SELECT DISTINCT country, category, keyword, country || '|' || category || '|' || keyword AS unit_id
FROM search_captures
