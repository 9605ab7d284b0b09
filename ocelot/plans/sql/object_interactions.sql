WITH {event_relations}
SELECT DISTINCT a.object_id AS source_id, b.object_id AS target_id, 'object_interaction_graph' AS qualifier
FROM rel a JOIN rel b ON a.event_id = b.event_id AND a.object_id < b.object_id
