WITH {event_relations},
spans AS (
  SELECT object_type, object_id, activity, min(ts) AS first_ts, max(ts) AS last_ts FROM rel GROUP BY ALL),
support AS (SELECT object_type, activity, count(*) AS objects FROM spans GROUP BY ALL),
pairs AS (
  SELECT a.object_type, a.activity, b.activity AS other_activity,
    count(*) FILTER (b.last_ts >= a.last_ts) AS response, count(*) FILTER (b.first_ts <= a.first_ts) AS precedence
  FROM spans a JOIN spans b USING (object_type, object_id)
  WHERE a.activity <> b.activity
  GROUP BY ALL),
rules AS (
  SELECT object_type, 'response' AS rule, activity, other_activity, response AS kept FROM pairs
  UNION ALL SELECT object_type, 'precedence', activity, other_activity, precedence FROM pairs)
SELECT object_type, rule, activity, other_activity, objects, kept
FROM rules JOIN support USING (object_type, activity)
WHERE objects >= 2 AND 10 * kept >= 9 * objects
