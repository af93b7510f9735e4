-- Units whose capture rows come from two or more shards.
SELECT country || '|' || category || '|' || keyword AS unit_id,
       list_sort(list(DISTINCT coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local'))) AS shards
FROM search_captures
GROUP BY country, category, keyword
HAVING count(DISTINCT coalesce(regexp_replace(device_id, '[^\p{L}\p{N}_-]', '_', 'g'), 'local')) >= 2
