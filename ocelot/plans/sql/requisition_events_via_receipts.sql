WITH receipts AS (SELECT * FROM rcv_transactions WHERE transaction_type = 'RECEIVE' AND po_header_id IS NOT NULL
  AND requisition_line_id IS NOT NULL AND creation_date IS NOT NULL),
last_order AS (SELECT requisition_line_id, arg_max(po_header_id, (creation_date, po_header_id)) AS po_header_id
  FROM receipts GROUP BY requisition_line_id),
req_lines AS (SELECT requisition_header_id, creation_date, unnest(lines) AS line FROM requisitions),
assigned AS (SELECT r.requisition_header_id, r.creation_date, l.po_header_id
  FROM req_lines r JOIN last_order l ON l.requisition_line_id = r.line.requisition_line_id)
SELECT 'CREATE PURCHASE REQUISITION' AS activity, creation_date AS ts, list_filter(['ORDER_' || po_header_id], lambda x: x IS NOT NULL) AS order_objs, []::VARCHAR[] AS invoice_objs, []::VARCHAR[] AS payment_objs, []::VARCHAR[] AS invpay_objs, []::VARCHAR[] AS vendor_objs, list_filter(['REQ_' || requisition_header_id], lambda x: x IS NOT NULL) AS req_objs
FROM assigned
WHERE (TRUE) AND 'CREATE PURCHASE REQUISITION' IS NOT NULL AND creation_date IS NOT NULL
