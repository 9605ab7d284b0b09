WITH {event_relations}
SELECT DISTINCT object_id, object_type FROM rel
