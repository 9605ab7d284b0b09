WITH {event_relations}
SELECT object_id, object_type, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM rel GROUP BY object_id, object_type
