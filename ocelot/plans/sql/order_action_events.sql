WITH invoiced AS (
  SELECT DISTINCT line.po_header_id AS po_header_id FROM (SELECT unnest(lines) AS line FROM ap_invoices)
  WHERE line.po_header_id IS NOT NULL),
vendors AS (
  SELECT po_header_id, list_sort(list_distinct(list('VENDOR_' || vendor_id))) AS vendor_objs
  FROM po_headers WHERE vendor_id IS NOT NULL AND po_header_id IS NOT NULL GROUP BY po_header_id)
SELECT (a.object_type_code || ' ' || a.action_code) AS activity, a.creation_date AS ts, list_filter(['ORDER_' || a.object_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, coalesce(v.vendor_objs, []::VARCHAR[]) AS vendor_objs, []::VARCHAR[] AS req_objs
FROM po_action_history a LEFT JOIN vendors v ON v.po_header_id = a.object_id
WHERE (a.object_id IN (SELECT po_header_id FROM invoiced)) AND (a.object_type_code || ' ' || a.action_code) IS NOT NULL AND a.creation_date IS NOT NULL
