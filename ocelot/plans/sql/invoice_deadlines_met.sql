WITH paid AS (
  SELECT invoice, min(ts) AS paid_ts
  FROM (SELECT unnest(invoice_objs) AS invoice, ts FROM ({payment_events}))
  GROUP BY invoice)
SELECT CAST(replace(d.invoice_objs[1], 'INVOICE_', '') AS BIGINT) AS invoice_id, d.activity AS deadline, d.ts AS deadline_ts,
  p.paid_ts, p.paid_ts <= d.ts AS met
FROM ({invoice_deadline_events}) d LEFT JOIN paid p ON p.invoice = d.invoice_objs[1]
