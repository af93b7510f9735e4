-- Capture ids on more than one row, and whether the copies differ anywhere.
SELECT 'search_captures' AS table_name, capture_id, count(*) AS copies,
       count(DISTINCT {'d': device_id, 'c': country, 'g': category, 'k': keyword, 's': start,
                       'st': status, 'h': html, 'f': fetched_at}) > 1 AS conflict
FROM search_captures GROUP BY capture_id HAVING count(*) > 1
UNION ALL
SELECT 'detail_captures', capture_id, count(*),
       count(DISTINCT {'u': job_url, 'st': status, 'h': html, 'f': fetched_at}) > 1
FROM detail_captures GROUP BY capture_id HAVING count(*) > 1
