SELECT activity, count(*) AS events FROM (
{flat_event_log}
) GROUP BY activity
