-- The earliest usable capture of every request, whole.
SELECT capture_id, device_id, country, category, keyword, start, html, fetched_at
FROM (
  SELECT DISTINCT * FROM search_captures
  WHERE status = 200 AND html IS NOT NULL AND html <> ''
)
QUALIFY row_number() OVER (PARTITION BY country, category, keyword, start ORDER BY fetched_at, capture_id) = 1
