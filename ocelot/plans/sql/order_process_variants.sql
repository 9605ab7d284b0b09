SELECT activities, count(*) AS orders
FROM (
  SELECT list(activity ORDER BY ts, activity) AS activities
  FROM (SELECT unnest(order_objs) AS order_id, activity, ts FROM ({flat_event_log}))
  GROUP BY order_id)
GROUP BY activities
