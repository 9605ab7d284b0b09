WITH {event_relations},
per_order AS (
  SELECT object_id AS order_id, min(ts) AS first_event_ts,
    min(ts) FILTER (WHERE activity = 'CREATE PURCHASE REQUISITION') AS requisition_ts,
    min(ts) FILTER (WHERE activity = 'GOODS RECEIPT') AS first_receipt_ts,
    min(ts) FILTER (WHERE activity = 'INVOICE CREATED') AS first_invoice_ts
  FROM rel WHERE object_type = 'ORDER_OBJS' GROUP BY object_id),
inv_ord AS (
  SELECT DISTINCT invoice_id, order_id FROM (
    SELECT i AS invoice_id, unnest(order_objs) AS order_id
    FROM (SELECT unnest(invoice_objs) AS i, order_objs FROM events WHERE len(invoice_objs) > 0 AND len(order_objs) > 0))),
paid AS (SELECT i AS invoice_id, min(ts) AS paid_ts FROM (SELECT unnest(invoice_objs) AS i, ts FROM events WHERE len(payment_objs) > 0) GROUP BY i),
first_payment AS (SELECT order_id, min(paid_ts) AS first_payment_ts FROM inv_ord JOIN paid USING (invoice_id) GROUP BY order_id)
SELECT p.*, f.first_payment_ts,
  CAST((epoch_us(f.first_payment_ts) - epoch_us(p.first_event_ts)) AS DOUBLE) / 86400000000 AS days_to_payment
FROM per_order p LEFT JOIN first_payment f USING (order_id)
