-- Unusable capture rows with the first reason that applies.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id) AS copy_no
  FROM search_captures
),
best AS (
  SELECT country, category, keyword, start, min((fetched_at, capture_id)) AS first_usable
  FROM search_captures
  WHERE status = 200 AND html IS NOT NULL AND html <> ''
  GROUP BY ALL
)
SELECT capture_id,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN status <> 200 THEN 'failed'
            WHEN html IS NULL OR html = '' THEN 'empty'
            ELSE 'superseded' END AS reason
FROM r LEFT JOIN best USING (country, category, keyword, start)
WHERE copy_no > 1 OR status <> 200 OR html IS NULL OR html = ''
   OR (fetched_at, capture_id) <> first_usable
