-- Shard of every device id with its number of capture rows.
SELECT device_id, coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local') AS shard,
       count(*) AS captures
FROM search_captures GROUP BY device_id
