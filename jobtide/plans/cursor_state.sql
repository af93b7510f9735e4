-- A set event is current when no later event of its shard sets or resets
-- the same unit and no later reset clears the whole shard.
WITH ev AS (
  SELECT *, coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local') AS shard
  FROM cursor_events
)
SELECT e.shard, e.unit_id, e.next_start, e.event_id AS last_event_id
FROM ev e
WHERE e.kind = 'set' AND e.unit_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM ev l
    WHERE l.shard = e.shard AND l.event_id > e.event_id
      AND (l.unit_id = e.unit_id OR (l.kind = 'reset' AND l.unit_id IS NULL))
  )
