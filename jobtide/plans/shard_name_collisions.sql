-- Shards reached by two or more distinct raw device ids.
WITH ids AS (
  SELECT device_id FROM search_captures WHERE device_id IS NOT NULL
  UNION
  SELECT device_id FROM cursor_events WHERE device_id IS NOT NULL
)
SELECT regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g') AS shard,
       list_sort(list(device_id)) AS device_ids
FROM ids
GROUP BY 1
HAVING count(*) >= 2
