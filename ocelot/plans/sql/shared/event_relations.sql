flat AS (
{flat_event_log}
),
keyed AS (
  SELECT *, sha256(concat_ws(chr(10), activity, strftime(ts, '%Y-%m-%d %H:%M:%S.%f'),
      CASE WHEN len(list_sort(flatten([order_objs, invoice_objs, payment_objs, invpay_objs, vendor_objs, req_objs]))) > 0 THEN array_to_string(list_sort(flatten([order_objs, invoice_objs, payment_objs, invpay_objs, vendor_objs, req_objs])), chr(10)) END)) AS k
  FROM flat),
events AS (
  SELECT k || '-' || CAST(row_number() OVER (PARTITION BY k) AS VARCHAR) AS event_id, * EXCLUDE (k) FROM keyed),
rel AS (
  SELECT event_id, activity, ts, unnest(order_objs) AS object_id, 'ORDER_OBJS' AS object_type FROM events
  UNION ALL SELECT event_id, activity, ts, unnest(invoice_objs), 'INVOICE_OBJS' FROM events
  UNION ALL SELECT event_id, activity, ts, unnest(payment_objs), 'PAYMENT_OBJS' FROM events
  UNION ALL SELECT event_id, activity, ts, unnest(invpay_objs), 'INVPAY_OBJS' FROM events
  UNION ALL SELECT event_id, activity, ts, unnest(vendor_objs), 'VENDOR_OBJS' FROM events
  UNION ALL SELECT event_id, activity, ts, unnest(req_objs), 'REQ_OBJS' FROM events)
