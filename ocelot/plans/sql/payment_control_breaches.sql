WITH paid AS (
  SELECT DISTINCT CAST(replace(payment_objs[1], 'PAYMENT_', '') AS BIGINT) AS payment_history_id,
    CAST(replace(invoice, 'INVOICE_', '') AS BIGINT) AS invoice_id, invoice, ts AS paid_ts
  FROM (SELECT payment_objs, unnest(invoice_objs) AS invoice, ts FROM ({payment_events}) WHERE activity = 'PAYMENT CREATED')),
orders AS (SELECT invoice_id, unnest(order_objs) AS order_obj FROM ({invoice_orders})),
receipts AS (SELECT order_objs[1] AS order_obj, ts FROM ({goods_receipt_events})),
approvals AS (
  SELECT invoice_objs[1] AS invoice, ts FROM ({invoice_approval_events})
  WHERE activity IN ('INVOICE APPROVED', 'INVOICE WFAPPROVED', 'INVOICE MANUALLY APPROVED'))
SELECT payment_history_id, invoice_id, 'HELD' AS control, paid_ts FROM paid p
WHERE EXISTS (FROM ap_holds h WHERE h.invoice_id = p.invoice_id AND h.hold_date <= p.paid_ts
  AND (h.release_lookup_code IS NULL OR h.last_update_date > p.paid_ts))
UNION ALL
SELECT payment_history_id, invoice_id, 'NOT RECEIVED', paid_ts FROM paid p
WHERE EXISTS (FROM orders o WHERE o.invoice_id = p.invoice_id)
  AND NOT EXISTS (FROM orders o JOIN receipts r USING (order_obj) WHERE o.invoice_id = p.invoice_id AND r.ts <= p.paid_ts)
UNION ALL
SELECT payment_history_id, invoice_id, 'NOT APPROVED', paid_ts FROM paid p
WHERE NOT EXISTS (FROM approvals a WHERE a.invoice = p.invoice AND a.ts <= p.paid_ts)
