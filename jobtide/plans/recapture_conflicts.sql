-- Requests with two or more usable captures of different content.
WITH u AS (
  SELECT DISTINCT capture_id, country, category, keyword, start, html, fetched_at
  FROM search_captures WHERE status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT country, category, keyword, start,
       count(DISTINCT capture_id) AS captures,
       count(DISTINCT html) AS versions,
       arg_min(capture_id, (fetched_at, capture_id)) AS kept_capture_id
FROM u
GROUP BY country, category, keyword, start
HAVING count(DISTINCT capture_id) >= 2 AND count(DISTINCT html) >= 2
