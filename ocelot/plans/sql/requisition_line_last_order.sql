WITH receipts AS (SELECT * FROM rcv_transactions WHERE transaction_type = 'RECEIVE' AND po_header_id IS NOT NULL
  AND requisition_line_id IS NOT NULL AND creation_date IS NOT NULL),
last_order AS (SELECT requisition_line_id, arg_max(po_header_id, (creation_date, po_header_id)) AS po_header_id
  FROM receipts GROUP BY requisition_line_id)
SELECT * FROM last_order
