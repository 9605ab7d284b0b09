WITH {event_relations}
SELECT event_id, activity, ts FROM events
