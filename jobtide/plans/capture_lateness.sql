-- Rows fetched earlier than the latest fetch among rows that arrived before.
WITH d AS (SELECT DISTINCT capture_id, fetched_at FROM search_captures),
w AS (
  SELECT capture_id, fetched_at,
         max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
)
SELECT capture_id, fetched_at,
       CAST(floor((epoch_us(prev) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM w
WHERE prev IS NOT NULL AND floor((epoch_us(prev) - epoch_us(fetched_at)) / 1000000.0) > 0
