WITH {event_relations}
SELECT event_id, activity, ts, row_number() OVER (ORDER BY ts, activity, event_id) AS position FROM events
