-- Capture rows per shard, UTC day and status, repeats included.
SELECT coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local') AS shard,
       CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       status,
       count(*) AS captures,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS empty
FROM search_captures
GROUP BY ALL
