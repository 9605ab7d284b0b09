WITH {event_relations},
ranked AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY ts, activity, event_id) AS r,
                  count(*) OVER (PARTITION BY object_id) AS n FROM rel)
SELECT event_id, object_id, object_type,
  CASE WHEN r = 1 THEN 'creation' WHEN r = n THEN 'termination' ELSE 'other' END AS qualifier FROM ranked
