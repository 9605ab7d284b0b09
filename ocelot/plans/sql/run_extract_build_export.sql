SELECT event_id AS ocel_event_id, object_id AS ocel_object_id, qualifier AS ocel_qualifier FROM ({qualify_lifecycle})
