WITH {event_relations}
SELECT event_id, object_id, object_type, CAST(NULL AS VARCHAR) AS qualifier FROM rel
