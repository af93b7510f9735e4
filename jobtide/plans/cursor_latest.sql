-- Last set per raw device id and unit, with the number of set events.
SELECT device_id, unit_id, arg_max(next_start, event_id) AS next_start, count(*) AS writes
FROM cursor_events
WHERE kind = 'set' AND unit_id IS NOT NULL
GROUP BY device_id, unit_id
