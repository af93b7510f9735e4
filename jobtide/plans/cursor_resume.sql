-- Usable requests at or after each unit's saved cursor (default 0), where the
-- cursor is the one saved by the shard of the unit's earliest usable capture.
WITH pages AS (
  SELECT * FROM (
    SELECT DISTINCT capture_id, device_id, country, category, keyword, start, fetched_at
    FROM search_captures WHERE status = 200 AND html IS NOT NULL AND html <> ''
  )
  QUALIFY row_number() OVER (PARTITION BY country, category, keyword, start ORDER BY fetched_at, capture_id) = 1
),
first_dev AS (
  SELECT country, category, keyword,
         arg_min(coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local'),
                 (fetched_at, capture_id)) AS shard
  FROM pages GROUP BY ALL
),
ev AS (
  SELECT *, coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local') AS shard
  FROM cursor_events
),
state AS (
  SELECT e.shard, e.unit_id, e.next_start
  FROM ev e
  WHERE e.kind = 'set' AND e.unit_id IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM ev l
      WHERE l.shard = e.shard AND l.event_id > e.event_id
        AND (l.unit_id = e.unit_id OR (l.kind = 'reset' AND l.unit_id IS NULL))
    )
),
cur AS (
  SELECT f.country, f.category, f.keyword, coalesce(s.next_start, 0) AS cursor
  FROM first_dev f LEFT JOIN state s
    ON s.shard = f.shard AND s.unit_id = f.country || '|' || f.category || '|' || f.keyword
)
SELECT p.country, p.category, p.keyword, p.start, c.cursor
FROM pages p JOIN cur c USING (country, category, keyword)
WHERE p.start >= c.cursor
