WITH typed AS (
  SELECT l.*, d.document_type FROM src_document_lines l JOIN src_documents d USING (document_id)),
ids AS (
  SELECT requisition_line_id, list(distribution_id ORDER BY distribution_id) AS ids FROM src_req_distributions WHERE requisition_line_id IS NOT NULL GROUP BY ALL),
invoice_lines AS (
  SELECT document_id, list({'line_number': line_number, 'po_header_id': po_header_id} ORDER BY line_number) AS items
  FROM typed WHERE document_type = 'INVOICE' AND line_type = 'INVOICE LINE' GROUP BY document_id),
schedules AS (
  SELECT document_id, list({'payment_num': line_number, 'due_date': due_date, 'discount_date': discount_date,
    'second_discount_date': second_discount_date, 'third_discount_date': third_discount_date} ORDER BY line_number) AS items
  FROM typed WHERE document_type = 'INVOICE' AND line_type = 'SCHEDULE' GROUP BY document_id),
requisition_lines AS (
  SELECT document_id, list({'requisition_line_id': requisition_line_id, 'distribution_ids': coalesce(ids, [])} ORDER BY line_number) AS items
  FROM typed LEFT JOIN ids USING (requisition_line_id) WHERE document_type = 'REQUISITION' AND line_type = 'REQUISITION LINE' GROUP BY document_id),
payments AS (
  SELECT document_id, list(invoice_payment_id ORDER BY invoice_payment_id) AS items
  FROM typed WHERE document_type = 'PAYMENT' AND line_type = 'PAYMENT DISTRIBUTION' AND invoice_payment_id IS NOT NULL GROUP BY document_id)
SELECT CASE document_type WHEN 'INVOICE' THEN 'ap_invoices' WHEN 'REQUISITION' THEN 'requisitions' WHEN 'PAYMENT' THEN 'ap_payments' END AS table_name,
  document_id AS id, creation_date,
  CASE WHEN document_type = 'INVOICE' THEN coalesce(i.items, []) END AS invoice_lines,
  CASE WHEN document_type = 'INVOICE' THEN coalesce(s.items, []) END AS schedules,
  CASE WHEN document_type = 'REQUISITION' THEN coalesce(r.items, []) END AS requisition_lines,
  CASE WHEN document_type = 'PAYMENT' THEN coalesce(p.items, []) END AS invoice_payment_ids
FROM src_documents LEFT JOIN invoice_lines i USING (document_id) LEFT JOIN schedules s USING (document_id)
LEFT JOIN requisition_lines r USING (document_id) LEFT JOIN payments p USING (document_id)
