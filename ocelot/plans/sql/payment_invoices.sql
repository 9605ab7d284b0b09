WITH pay_inv AS (
  SELECT d.payment_history_id, list_sort(list_distinct(list('INVOICE_' || p.invoice_id) FILTER (WHERE p.invoice_id IS NOT NULL))) AS invoice_objs
  FROM (SELECT payment_history_id, unnest(invoice_payment_ids) AS ip FROM ap_payments) d
  LEFT JOIN ap_invoice_payments p ON p.invoice_payment_id = d.ip
  WHERE d.ip IS NOT NULL
  GROUP BY d.payment_history_id)
SELECT payment_history_id, coalesce(invoice_objs, []::VARCHAR[]) AS invoice_objs FROM pay_inv
