WITH {event_relations}
SELECT activity, object_type, count(DISTINCT event_id) AS events, count(DISTINCT object_id) AS objects FROM rel GROUP BY activity, object_type
