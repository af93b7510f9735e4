-- Cursor state after resetting the whole shard of the earliest event.
WITH ev AS (
  SELECT *, coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local') AS shard
  FROM cursor_events
),
target AS (SELECT arg_min(shard, event_id) AS shard FROM ev),
state AS (
  SELECT e.shard, e.unit_id, e.next_start
  FROM ev e
  WHERE e.kind = 'set' AND e.unit_id IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM ev l
      WHERE l.shard = e.shard AND l.event_id > e.event_id
        AND (l.unit_id = e.unit_id OR (l.kind = 'reset' AND l.unit_id IS NULL))
    )
)
SELECT * FROM state WHERE shard <> (SELECT shard FROM target)
