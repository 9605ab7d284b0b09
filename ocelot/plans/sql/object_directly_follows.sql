WITH {event_relations},
stepped AS (SELECT object_type, object_id, activity, ts,
                   lag(activity) OVER (PARTITION BY object_id ORDER BY ts, activity, event_id) AS prev,
                   lag(ts) OVER (PARTITION BY object_id ORDER BY ts, activity, event_id) AS prev_ts,
                   row_number() OVER (PARTITION BY object_id ORDER BY ts, activity, event_id) AS r FROM rel)
SELECT object_type, prev AS source_activity, activity AS target_activity, count(*) AS steps, count(DISTINCT object_id) AS objects,
  avg(CAST(epoch_us(ts) - epoch_us(prev_ts) AS DOUBLE) / 3600000000) AS mean_hours,
  max(CAST(epoch_us(ts) - epoch_us(prev_ts) AS DOUBLE) / 3600000000) AS max_hours
FROM stepped WHERE r > 1 GROUP BY object_type, prev, activity
