WITH pay_inv AS (
  SELECT d.payment_history_id, list_sort(list_distinct(list('INVOICE_' || p.invoice_id) FILTER (WHERE p.invoice_id IS NOT NULL))) AS invoice_objs
  FROM (SELECT payment_history_id, unnest(invoice_payment_ids) AS ip FROM ap_payments) d
  LEFT JOIN ap_invoice_payments p ON p.invoice_payment_id = d.ip
  WHERE d.ip IS NOT NULL
  GROUP BY d.payment_history_id)
SELECT a.transaction_type AS activity, a.creation_date AS ts, []::VARCHAR[] AS order_objs, coalesce(pi.invoice_objs, []::VARCHAR[]) AS invoice_objs, list_filter(['PAYMENT_' || a.payment_history_id], lambda x: x IS NOT NULL) AS payment_objs, list_sort(list_distinct(list_transform(list_filter(a.invoice_payment_ids, lambda x: x IS NOT NULL), lambda x: 'INVPAY_' || x))) AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_payments a LEFT JOIN pay_inv pi USING (payment_history_id)
WHERE (TRUE) AND a.transaction_type IS NOT NULL AND a.creation_date IS NOT NULL
