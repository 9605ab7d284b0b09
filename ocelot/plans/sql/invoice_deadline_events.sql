WITH sched AS (SELECT invoice_id, unnest(schedules) AS s FROM ap_invoices),
dates AS (
  SELECT invoice_id, 'DUE_DATE' AS field, s.due_date AS raw FROM sched
  UNION ALL SELECT invoice_id, 'DISCOUNT_DATE', s.discount_date FROM sched
  UNION ALL SELECT invoice_id, 'SECOND_DISCOUNT_DATE', s.second_discount_date FROM sched
  UNION ALL SELECT invoice_id, 'THIRD_DISCOUNT_DATE', s.third_discount_date FROM sched),
trimmed AS (SELECT invoice_id, field, raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS txt FROM dates),
parsed AS (
  SELECT invoice_id, field, raw,
    CASE WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN TRY_CAST(replace(txt, 'T', ' ') AS TIMESTAMP) END AS iso_at,
    CASE WHEN regexp_full_match(txt, '[0-9]{2}-(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{2}')
         THEN TRY_CAST('20' || substr(txt, 8, 2) || '-' || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], substr(txt, 4, 3)) AS VARCHAR), 2, '0') || '-' || substr(txt, 1, 2) AS TIMESTAMP) END AS dmy_at
  FROM trimmed)
SELECT ('INVOICE ' || field) AS activity, (iso_at + INTERVAL 23 HOUR + INTERVAL 59 MINUTE) AS ts, []::VARCHAR[] AS order_objs, list_filter(['INVOICE_' || invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM parsed
WHERE (iso_at IS NOT NULL) AND ('INVOICE ' || field) IS NOT NULL AND (iso_at + INTERVAL 23 HOUR + INTERVAL 59 MINUTE) IS NOT NULL
