WITH inv_orders AS (
  SELECT invoice_id, list_sort(list_distinct(list('ORDER_' || po_header_id))) AS order_objs
  FROM (SELECT invoice_id, line.po_header_id AS po_header_id FROM (SELECT invoice_id, unnest(lines) AS line FROM ap_invoices))
  WHERE po_header_id IS NOT NULL AND invoice_id IS NOT NULL
  GROUP BY invoice_id)
SELECT invoice_id, order_objs FROM inv_orders
