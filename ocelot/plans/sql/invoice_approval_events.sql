WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT ('INVOICE ' || s.response) AS activity, s.last_update_date AS ts, coalesce(o.order_objs, []::VARCHAR[]) AS order_objs, list_filter(['INVOICE_' || s.invoice_id], lambda x: x IS NOT NULL) AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, []::VARCHAR[] AS req_objs
FROM ap_approvals s LEFT JOIN inv_orders o USING (invoice_id)
WHERE (TRUE) AND ('INVOICE ' || s.response) IS NOT NULL AND s.last_update_date IS NOT NULL
