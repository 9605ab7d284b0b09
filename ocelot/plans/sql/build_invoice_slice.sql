WITH flat AS (
WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT 'INVOICE CREATED' AS activity, s.creation_date AS ts, coalesce(o.order_objs, []::VARCHAR[]) AS order_objs, list_filter(['INVOICE_' || s.invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, list_filter(['VENDOR_' || s.vendor_id], lambda x: x IS NOT NULL) AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_invoices s LEFT JOIN inv_orders o USING (invoice_id)
WHERE (TRUE) AND 'INVOICE CREATED' IS NOT NULL AND s.creation_date IS NOT NULL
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
SELECT event_id, activity, ts, object_id, object_type FROM rel
